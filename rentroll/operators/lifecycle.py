"""Listing lifecycle metrics: price changes, turnover, survival and a matched rent index.

All metrics derive from one row per listing and month, so the size of a per-listing window partition
is bounded by the number of months in the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.sources.scratch import materialize


def adjacent_month_value(column: str, offset: int) -> Column:
    """Return a listing's value in the previous (-1) or next (1) calendar month, or null if it has no row there."""
    listing_window = Window.partitionBy("listing_id").orderBy("month")
    is_adjacent = F.lead("month", offset).over(listing_window) == F.add_months(
        "month", offset
    )
    return F.when(is_adjacent, F.lead(column, offset).over(listing_window))


def months_seen() -> Column:
    """Return the running count of months in which a listing was observed, including the current one."""
    return F.row_number().over(Window.partitionBy("listing_id").orderBy("month"))


def count_price_changes(monthly: DataFrame) -> DataFrame:
    """Count rent cuts and rises per area and month, among listings carried over from the previous month."""
    previous_price = adjacent_month_value("price", -1)
    change = F.col("change")
    return (
        monthly.withColumn("change", (F.col("price") - previous_price) / previous_price)
        .filter(change.isNotNull())
        .groupBy("freguesia", "month")
        .agg(
            F.count("*").alias("carried"),
            F.count_if(change < 0).alias("cuts"),
            F.count_if(change > 0).alias("rises"),
            F.avg(F.when(change < 0, -change)).alias("avg_cut"),
            F.avg(F.when(change > 0, change)).alias("avg_rise"),
        )
    )


def compute_turnover(monthly: DataFrame) -> DataFrame:
    """Count retained, new, returning (or relocated) and churned listings per area and month."""
    arrival = (
        F.when(adjacent_month_value("freguesia", -1) == F.col("freguesia"), "stayed")
        .when(months_seen() == 1, "fresh")
        .otherwise("returned")
    )
    departure = F.when(
        ~adjacent_month_value("freguesia", 1).eqNullSafe(F.col("freguesia")), "gone"
    )
    transitions = ("stayed", "fresh", "returned", "gone")
    turnover = materialize(
        monthly.withColumns({"arrival": arrival, "departure": departure})
        .selectExpr(
            "freguesia",
            "stack(2, month, arrival, add_months(month, 1), departure) AS (month, move)",
        )
        .filter(F.isnotnull("move"))
        .groupBy("freguesia", "month")
        .agg(
            F.count_if(F.col("move") != "gone").alias("active"),
            *[
                F.count_if(F.col("move") == transition).alias(transition)
                for transition in transitions
            ],
        )
    )
    # Drop the month after the history ends, in which every listing would appear to have churned.
    return turnover.filter(F.col("month") < turnover.select(F.max("month")).scalar())


def compute_listing_spells(monthly: DataFrame) -> DataFrame:
    """Return each spell of consecutive months in which a listing was advertised, with its first and last rent."""
    spell_start = F.when(
        adjacent_month_value("month", -1).isNull(),
        F.struct("month", "freguesia", "rooms", "price"),
    )
    latest_start = F.last(spell_start, ignorenulls=True).over(
        Window.partitionBy("listing_id").orderBy("month")
    )
    spells = materialize(
        monthly.withColumns(
            {"first": latest_start, "closes": adjacent_month_value("month", 1).isNull()}
        )
        .filter("closes")
        .selectExpr(
            "listing_id",
            "first.month AS first_month",
            "month AS last_month",
            "int(months_between(month, first.month)) + 1 AS months",
            "first.freguesia",
            "first.rooms",
            "first.price AS first_price",
            "price AS last_price",
        )
    )
    return spells.withColumn(
        "still_listed",
        F.col("last_month") == spells.select(F.max("last_month")).scalar(),
    )


def survival(listing_spells: DataFrame, max_room_group: int = 4) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of spell durations per area and room group.

    Ongoing spells are right-censored: they count as at risk while observed, but never as ended.
    """
    cohort_window = Window.partitionBy("freguesia", "room_group")
    conditional_survival = (F.col("at_risk") - F.col("ended")) / F.col("at_risk")
    return (
        listing_spells.groupBy(
            "freguesia",
            F.least("rooms", F.lit(max_room_group)).alias("room_group"),
            "months",
        )
        .agg(
            F.count_if(~F.col("still_listed")).alias("ended"),
            F.count_if("still_listed").alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("ended") + F.col("censored")).over(
                cohort_window.orderBy(F.desc("months"))
            ),
        )
        .select("freguesia", "room_group", "months", "at_risk", "ended", "censored")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(cohort_window.orderBy("months")),
        )
    )


def compute_matched_index(monthly: DataFrame, max_factor: int = 2) -> DataFrame:
    """Compute a chained rent index per area from listings observed there in two consecutive months.

    Rent changes by more than a factor of ``max_factor`` in either direction are excluded as parsing errors.
    """
    previous_price = F.col("earlier_price").cast("long")
    current_price = F.col("price").cast("long")
    is_same_area = adjacent_month_value("freguesia", -1) == F.col("freguesia")
    log_change = F.when(
        (current_price * max_factor >= previous_price)
        & (current_price <= previous_price * max_factor),
        F.log(current_price / previous_price),
    )
    cumulative_window = Window.partitionBy("freguesia").orderBy("month")
    return (
        monthly.withColumn(
            "earlier_price", F.when(is_same_area, adjacent_month_value("price", -1))
        )
        .groupBy("freguesia", "month")
        .agg(
            F.count(log_change).alias("matches"),
            F.coalesce(F.avg(log_change), F.lit(0.0)).alias("log_link"),
        )
        .withColumns(
            {
                "link": F.exp("log_link"),
                "rent_index": 100 * F.exp(F.sum("log_link").over(cumulative_window)),
            }
        )
        .drop("log_link")
    )
