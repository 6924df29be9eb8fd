"""Date arithmetic on TIMESTAMP_NTZ values. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal with the wall-clock time of ``dt``."""
    return F.lit(dt.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def first_of_month(day: date) -> date:
    """Return the first day of the month containing ``day``."""
    return date(day.year, day.month, 1)


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_end(column: str) -> Column:
    """Return the timestamp at 23:59:59 on the last day of a date's month."""
    return F.last_day(column).cast("timestamp_ntz") + F.expr("INTERVAL 86399 SECONDS")


def month_index(column: str) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(column) * 12 + F.month(column)


def epoch_minutes(column: str) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    epoch_days = F.unix_date(F.col(column).cast("date")).cast("long")
    return epoch_days * 1440 + F.hour(column) * 60 + F.minute(column)
