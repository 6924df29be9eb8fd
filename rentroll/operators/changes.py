"""Compute the upserts and deletes between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.sources.catalog import DELETE_FLAG_COLUMN


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per inserted, updated or deleted key, with the columns of ``old_df``.

    A deleted key has ``removed`` set to true and null values. ``previous`` is a struct of the key's old values.
    """
    values = F.struct(*[column for column in old_df.columns if column not in key])
    joined = old_df.select(*key, values.alias("previous")).join(
        new_df.select(*key, values.alias("now")), list(key), "full"
    )
    changed = joined.filter(~F.col("previous").eqNullSafe(F.col("now")))
    return changed.select(
        *key, "now.*", F.isnull("now").alias(DELETE_FLAG_COLUMN), "previous"
    )
