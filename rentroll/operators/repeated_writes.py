"""Detect duplicate page writes left by crashed or overlapping runs.

A write is the set of raw rows with the same area and timestamp. It is superseded if it has listing ids and a single
later write for the same area and month contains all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import truncate_to_month
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.sources.scratch import materialize

WRITE_KEY = ["freguesia", "scraped_at"]

_LISTING_KEY = ["freguesia", "month", "id"]


def find_superseded_writes(raw: DataFrame) -> DataFrame:
    """Return each superseded write, with the timestamp of the latest superseding write as ``superseded_at``.

    To avoid an all-pairs comparison, writes with identical id sets are deduplicated to the latest one, which is then
    compared only with later writes that contain its rarest id. Neither a frequently rewritten page nor a listing that
    appears on every page therefore causes quadratic growth.

    Only ids that recur within their area and month are compared, since a write with a unique id cannot be superseded.
    """
    listings = raw.filter((F.col("id") != "") & F.isnotnull("freguesia")).select(
        *WRITE_KEY, "id"
    )
    listings = _flag_possible_duplicates(
        listings.withColumn("month", truncate_to_month("scraped_at"))
    )
    candidate_writes = (
        listings.groupBy(*WRITE_KEY)
        .agg(F.every("may_recur").alias("is_suspect"))
        .filter("is_suspect")
    )
    ids = materialize(
        listings.filter("may_recur").drop("may_recur").distinct(), compress=True
    )
    fingerprint = F.struct(
        "freguesia",
        F.min("month"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), "id")) for seed in (1, 2))
    )
    writes = materialize(
        ids.groupBy(*WRITE_KEY)
        .agg(fingerprint.alias("content"))
        .join(candidate_writes, WRITE_KEY, "left")
    )
    dedup_aggs = (
        F.max("scraped_at").alias("latest_copy"),
        F.max("is_suspect").alias("has_suspect"),
    )
    latest_by_fingerprint = materialize(writes.groupBy("content").agg(*dedup_aggs))

    deduplicated_writes = latest_by_fingerprint.selectExpr(
        "content.freguesia", "latest_copy AS scraped_at", "has_suspect"
    )
    supersets = _find_latest_supersets(
        materialize(ids.join(deduplicated_writes, WRITE_KEY), compress=True)
    )
    return (
        writes.filter("is_suspect")
        .join(latest_by_fingerprint, "content")
        .join(
            supersets.withColumnRenamed("scraped_at", "latest_copy"),
            ["freguesia", "latest_copy"],
            "left",
        )
        .select(*WRITE_KEY, F.coalesce("cover", "latest_copy").alias("superseded_at"))
        .filter("superseded_at > scraped_at")
    )


def _flag_possible_duplicates(listings: DataFrame) -> DataFrame:
    """Add ``may_recur``: true if another write for the area and month has the row's id, with some false positives."""
    hashed = listings.withColumn("listing", F.xxhash64(*_LISTING_KEY))
    recurrence = hashed.groupBy("listing").agg(
        (F.min("scraped_at") < F.max("scraped_at")).alias("recurs")
    )
    return hashed.withColumn(
        "may_recur", build_bitmap_filter(recurrence.filter("recurs"), ["listing"])
    ).drop("listing")


def _find_latest_supersets(ids: DataFrame) -> DataFrame:
    """Return each ``has_suspect`` write that is a subset of a later write, with the latest such timestamp as ``cover``."""
    id_counts = materialize(ids.groupBy(*_LISTING_KEY).count())
    rarest = F.min(F.struct("count", "month", "id")).alias("rarest")
    candidate_ids = ids.filter("has_suspect")
    writes = (
        candidate_ids.join(id_counts, _LISTING_KEY)
        .groupBy(*WRITE_KEY)
        .agg(rarest, F.count("*").alias("size"))
    )
    blocking_keys = materialize(
        writes.filter("rarest.count > 1").select(
            *WRITE_KEY, "size", "rarest.month", "rarest.id"
        )
    )
    other_ids = ids.withColumnRenamed("scraped_at", "cover")
    candidate_pairs = (
        blocking_keys.join(other_ids, _LISTING_KEY)
        .filter("cover > scraped_at")
        .select(*WRITE_KEY, "size", "cover")
    )
    shared_ids = (
        materialize(candidate_pairs)
        .join(candidate_ids, WRITE_KEY)
        .join(other_ids, ["freguesia", "cover", "id"], "left_semi")
    )
    supersets = (
        shared_ids.groupBy(*WRITE_KEY, "cover", "size").count().filter("count = size")
    )
    return supersets.groupBy(*WRITE_KEY).agg(F.max("cover").alias("cover"))
