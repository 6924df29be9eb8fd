"""Skew-safe running aggregates, for keys that may have too many rows for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.sources.scratch import materialize

Aggregates = Mapping[str, tuple[str, Column]]

# Each aggregate function, paired with a function that merges two of its partial results. Both ignore nulls.
_AGGREGATE_FUNCTIONS = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

# Rows are counted per hash bucket, so skewed keys can be detected without shuffling the keys themselves.
# A hash bucket is hot if it exceeds both the minimum row count and 1/4096 of the rows in all buckets above that minimum.
_NUM_HASH_BUCKETS = 65_536
_HOT_BUCKET_DIVISOR = 4096
_CROWDED_MIN_ROWS = 2000


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    before: Aggregates | None = None,
    after: Aggregates | None = None,
) -> DataFrame:
    """Add running aggregates over the rows with the same key that strictly precede or follow each row.

    ``before`` and ``after`` map new column names to ``("min" | "max" | "sum", value)``. ``order_col``
    must be unique within a key, and ``bucket`` must be monotonically non-decreasing in ``order_col``.

    A plain window would send all rows of a key to one task, so skewed keys are detected first and
    range-partitioned by ``bucket``. Each window partition then holds either one bucket's rows or one
    total per bucket, and an extra row in each bucket carries the totals of the other buckets.
    """
    hashed = materialize(df, compress=True).withColumn("_slot", _hash_bucket(keys))
    hot_buckets = _find_hot_buckets(hashed)
    directions = ((before or {}, F.asc), (after or {}, F.desc))
    agg_specs = [
        (name, *_AGGREGATE_FUNCTIONS[func_name], value, sort)
        for aggs, sort in directions
        for name, (func_name, value) in aggs.items()
    ]
    key_window = Window.partitionBy("_slot", *keys)
    bucket_window = Window.partitionBy("_slot", *keys, "_bucket")

    input_cols = {}
    total_cols = []
    carry_cols = []
    output_cols = {}
    for name, aggregate, combine, value, sort in agg_specs:
        input_cols[name] = value
        total_cols.append(aggregate(name).alias(name))
        carry_cols.append(
            aggregate(name)
            .over(
                key_window.orderBy(sort("_bucket")).rowsBetween(*_PRECEDING_ROWS_FRAME)
            )
            .alias(f"_{name}")
        )
        within_bucket = aggregate(name).over(
            bucket_window.orderBy(sort(order_col)).rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        output_cols[name] = combine(
            within_bucket,
            F.max(f"_{name}").over(bucket_window) if hot_buckets else F.lit(None),
        )

    bucketed = hashed.withColumns(
        {
            "_bucket": F.when(F.col("_slot").isin(hot_buckets), bucket),
            "_own": F.lit(True),
            **input_cols,
        }
    )
    if hot_buckets:
        bucket_totals = (
            bucketed.filter(F.isnotnull("_bucket"))
            .groupBy("_slot", *keys, "_bucket")
            .agg(*total_cols)
        )
        bucketed = bucketed.unionByName(
            bucket_totals.select("_slot", *keys, "_bucket", *carry_cols),
            allowMissingColumns=True,
        )
    return (
        bucketed.withColumns(output_cols)
        .filter("_own")
        .select(*df.columns, *output_cols)
    )


def build_skewed_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys too large for a plain window, plus hash collisions, or None if there is no skew."""
    hot_buckets = _find_hot_buckets(df.withColumn("_slot", _hash_bucket(keys)))
    return _hash_bucket(keys).isin(hot_buckets) if hot_buckets else None


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), _NUM_HASH_BUCKETS)


def _find_hot_buckets(hashed: DataFrame) -> list[int]:
    """Return the hot hash buckets, which cover all skewed keys and number fewer than ``_HOT_BUCKET_DIVISOR``."""
    row_counts = dict(
        hashed.groupBy("_slot")
        .count()
        .filter(F.col("count") > _CROWDED_MIN_ROWS)
        .collect()
    )
    threshold = sum(row_counts.values()) / _HOT_BUCKET_DIVISOR
    return [
        bucket_id
        for bucket_id, row_count in row_counts.items()
        if row_count > threshold
    ]
