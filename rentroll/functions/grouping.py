"""Grouping keys that produce the same groups as the original columns with a more efficient physical plan."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def aggregate_by(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Run ``df.groupBy(*keys).agg(*aggregates)``, optimized for sort-based aggregation over structs or strings.

    Spark's sort compares an 8-byte prefix of the first key and falls back to full row comparison only on ties.
    URLs, listing ids and slugs often share a prefix, so a hash of the keys is used as the leading key.
    """
    return (
        df.groupBy(F.hash(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def window_by(*keys: str | Column) -> WindowSpec:
    """Return ``Window.partitionBy(*keys)`` with a leading hash key for faster sorting, as in :func:`aggregate_by`."""
    return Window.partitionBy(F.hash(*keys), *keys)


def post_join_group_key(*keys: str) -> Column:
    """Wrap the join keys in a struct named ``keys``, for grouping by them directly after a join.

    Grouping by the original columns would reuse the join's partitioning, so Spark could not split skewed partitions.
    """
    return F.struct(*keys).alias("keys")
