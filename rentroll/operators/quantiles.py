"""Skew-safe exact quantiles per group, without sending a large group to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.operators.running import with_running

_BUCKETS_PER_DOUBLING = 128


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's row count as ``listings``, plus one column per named quantile of ``value``.

    Quantile ``p`` is the value at position ``p * (n - 1)`` of the sorted values, with linear interpolation.
    Null values are ignored. Duplicate values are aggregated into counts before the shuffle, and the counts
    are ranked in logarithmic buckets.
    """
    counts = df.select(*keys, value.cast("double").alias("value")).dropna(
        subset="value"
    )
    counts = counts.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    bucket = F.floor(
        F.signum("value") * F.log2(F.abs("value") + 1) * _BUCKETS_PER_DOUBLING
    )
    count_agg = ("sum", F.col("copies"))
    ranked = with_running(
        counts,
        keys,
        "value",
        bucket,
        before={"below": count_agg},
        after={"above": count_agg},
    )
    ranked = ranked.withColumn("listings", F.expr("below + copies + above"))

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(rank < F.expr("below + copies"), F.col("value")))

    def quantile(p: float) -> Column:
        position = (F.col("listings") - 1) * float(p)
        low = value_at_rank(F.floor(position))
        high = value_at_rank(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    return ranked.groupBy(*keys, "listings").agg(
        *[quantile(p).alias(name) for name, p in quantiles.items()]
    )
