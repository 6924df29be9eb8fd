"""Fuzzy matching of listings for the same home that differ slightly in title, floor area and rent.

Two listings match if they have the same area, rooms and amenities, their titles refer to the same
place, and their floor areas and rents are within tolerance. A place is a street name, ignoring case,
accents, abbreviations and surrounding words, and allowing one typo. Door numbers must be equal when
both titles have one. Titles without a street are compared by their set of words.

A place with many listings will produce coincidental matches. Each pair is therefore scored by the
expected number of unrelated listings that would match equally well, and rejected unless that is small.

The best match is found exactly, without an all-pairs self-join per street: each listing probes the few
floor areas within tolerance and, in each, only its own rent and the nearest below and above. Blocking
keys are 64-bit hashes, so the search does not shuffle titles or area names.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentroll.functions import titles
from rentroll.functions.grouping import window_by
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.session import limit_split_size
from rentroll.sources.catalog import FLAG_COLUMNS
from rentroll.sources.scratch import frees_its_steps, materialize


class Tolerance(NamedTuple):
    """Maximum difference between two listings: floor area in square metres, rent as a fraction of the lower rent."""

    sqm: int
    rent: float


# Ordered from strongest to weakest title evidence. Weaker evidence requires tighter tolerances.
TOLERANCES = {
    "address": Tolerance(4, 0.12),
    "street": Tolerance(2, 0.06),
    "title": Tolerance(1, 0.03),
}

_BLOCKING_KEY = ["freguesia", "rooms", *FLAG_COLUMNS, "place", "door"]
_CELL_KEY = ["block", "sqm"]
_NO_DOOR, _ANY_DOOR = "", "*"

# Bucket widths for estimating listing density, in square metres and log rent.
_PATCH_SQM, _PATCH_RENT = 16, 0.4
# Asking rents are round numbers, so even equal rents only agree to within this fraction.
_RENT_RESOLUTION = 0.02
# Pseudocounts for additive smoothing per place, bucket and area, since a zero count does not imply zero density.
_UNSEEN_IN_PLACE = 0.25
_UNSEEN_IN_PATCH = 0.75
_UNSEEN_IN_AREA = 10


def with_address_columns(current: DataFrame) -> DataFrame:
    """Parse ``place``, ``door`` and the ``is_street`` flag from each listing's title."""
    return (
        current.select(
            "*", F.explode(F.array(titles.normalize_title("title"))).alias("folded")
        )
        .withColumn("street", titles.extract_normalized_street("folded"))
        .withColumns(
            {
                "place": F.coalesce("street", titles.sorted_distinct_words("folded")),
                "door": titles.extract_door_number("folded"),
                "is_street": F.isnotnull("street"),
            }
        )
        .select("listing_id", *_BLOCKING_KEY, "sqm", "price", "is_street")
    )


@frees_its_steps
def best_matches(
    current: DataFrame,
    tolerances: Mapping[str, Tolerance] = TOLERANCES,
    max_chance: float = 0.01,
) -> DataFrame:
    """Return the best match for each listing that has one, with its ``evidence`` level and ``chance`` score.

    ``chance`` is the expected number of false matches: the number of other listings at the place, times the fraction
    of the area's listings with the same room count that are as close in floor area and rent. The false positive rate
    for unrelated listings is about three times ``max_chance``, regardless of the area's density. Matches are ranked
    by evidence, then exact spelling, then floor area difference, then rent difference.
    """
    with limit_split_size(current.sparkSession):
        listings = materialize(with_address_columns(current), compress=True)
        matchable = listings.filter(F.col("place") != "").dropna(subset=_BLOCKING_KEY)
        candidates = matchable.withColumn(
            "door",
            _explode_door_keys(F.array("door", F.lit(_ANY_DOOR)), F.array("door")),
        )
        candidates = candidates.select(
            "listing_id", F.xxhash64(*_BLOCKING_KEY).alias("block"), "sqm", "price"
        )
        bands = _build_size_bands(candidates)
        sqm_tolerance = _lookup_by_strength(
            [tolerances[evidence].sqm for evidence in TOLERANCES]
        )
        rent_tolerance = _lookup_by_strength(
            [float(tolerances[evidence].rent) for evidence in TOLERANCES]
        )
        probes = materialize(
            _expand_to_nearby_sizes(
                _expand_search_blocks(matchable), bands, sqm_tolerance
            ),
            compress=True,
        )
        nearest = _find_nearest_price_candidates(candidates, probes, rent_tolerance)
    match_id = F.when(
        F.col("offer.first_id") != F.col("listing_id"), F.col("offer.first_id")
    ).otherwise(F.nullif("offer.last_id", "listing_id"))
    pairs = (
        probes.join(nearest, [*_CELL_KEY, "price"])
        .withColumns({"match_id": match_id, "rent_gap": _relative_rent_diff()})
        .filter(F.isnotnull("match_id") & (F.col("rent_gap") <= rent_tolerance))
    )
    ranking = F.struct(
        "strength", "respelled", "sqm_gap", "rent_gap", "match_id", "evidence", "chance"
    )
    return (
        _with_local_density(pairs, listings, bands)
        .withColumns(
            {
                "chance": _expected_false_matches(F.col("rent_gap")),
                "evidence": _lookup_by_strength(list(TOLERANCES)),
            }
        )
        .filter(F.col("chance") <= max_chance)
        .groupBy("listing_id", "freguesia")
        .agg(F.min(ranking).alias("best"))
        .select("listing_id", "freguesia", "best.*")
        .select(
            "listing_id",
            "match_id",
            "freguesia",
            "evidence",
            "respelled",
            "sqm_gap",
            "rent_gap",
            "chance",
        )
    )


def _with_local_density(
    pairs: DataFrame, listings: DataFrame, bands: DataFrame
) -> DataFrame:
    """Add ``crowding``: the expected number of listings, excluding the pair, per square metre and unit of log rent.

    Uses the larger of the two blocks. Otherwise a whole dense block could match one differently worded listing.
    """
    area_key = ["freguesia", "rooms"]

    def smoothed_count(count: Column, pseudocount: float) -> Column:
        return F.greatest(count - 2, F.lit(0)) + pseudocount

    share = smoothed_count(F.col("count"), _UNSEEN_IN_PATCH) / smoothed_count(
        F.sum("count").over(window_by(*area_key)), _UNSEEN_IN_AREA
    )
    bucket_shares = (
        listings.groupBy(*area_key, _density_bucket_key().alias("patch"))
        .count()
        .select("freguesia", "patch", share.alias("share"))
    )
    block_sizes = materialize(
        bands.groupBy("block").agg(F.sum("adverts").alias("crowd")).filter("crowd > 2")
    )
    expected_count = smoothed_count(
        F.greatest("crowd", "own_crowd"), _UNSEEN_IN_PLACE
    ) * F.col("share")
    joined = (
        pairs.join(block_sizes, "block", "left")
        .join(block_sizes.toDF("own_block", "own_crowd"), "own_block", "left")
        .join(materialize(bucket_shares), "patch")
    )
    return joined.withColumn("crowding", expected_count / (_PATCH_SQM * _PATCH_RENT))


def _density_bucket_key() -> Column:
    return F.xxhash64(
        "freguesia",
        "rooms",
        F.floor(F.col("sqm") / _PATCH_SQM),
        F.floor(F.ln("price") / _PATCH_RENT),
    )


def _lookup_by_strength(values: list) -> Column:
    return F.lit(values)[F.col("strength")]


def _relative_rent_diff() -> Column:
    return F.abs(F.col("offer.price") - F.col("price")) / F.least(
        "offer.price", "price"
    )


def _expected_false_matches(rent_gap: Column) -> Column:
    return (
        F.col("crowding")
        * (2.0 * F.col("sqm_gap") + 1)
        * (2 * rent_gap + _RENT_RESOLUTION)
    )


def _explode_door_keys(numbered_keys: Column, unnumbered_keys: Column) -> Column:
    """Explode a listing into one row per door key that it is indexed under or probes.

    Listings with a door number are also indexed under a wildcard key, so that listings without one
    can probe the wildcard instead of every number on the street.
    """
    return F.explode(
        F.when(F.col("door") != _NO_DOOR, numbered_keys).otherwise(unnumbered_keys)
    )


def _find_spelling_variants(listings: DataFrame) -> DataFrame:
    """Pair each place with the other places in its area that differ by one typo.

    Such names become equal after deleting at most one character from each (symmetric delete), so an
    equi-join finds them, with group sizes bounded by the alphabet rather than the data volume.
    """
    deletion_hashes = "transform(sequence(1, length(place) + 1), at -> xxhash64(overlay(place PLACING '' FROM at FOR 1)))"
    variants = (
        listings.select("freguesia", "place")
        .distinct()
        .selectExpr(
            "freguesia",
            "place",
            f"explode(array_distinct({deletion_hashes})) AS variant",
        )
    )
    # Force a sort-merge join: the planner underestimates the exploded size and would broadcast the variants.
    return materialize(
        variants.join(
            variants.withColumnRenamed("place", "spelling").hint("merge"),
            ["freguesia", "variant"],
        )
        .filter("spelling != place")
        .select("freguesia", "place", "spelling")
        .distinct()
    )


def _expand_search_blocks(listings: DataFrame) -> DataFrame:
    """Expand each listing into one probe per ``block`` (spelling and door key) that could contain a match."""
    evidence_rank = list(TOLERANCES).index
    strength = (
        F.when(~F.col("door").isin(_NO_DOOR, _ANY_DOOR), evidence_rank("address"))
        .when(F.col("is_street"), evidence_rank("street"))
        .otherwise(evidence_rank("title"))
    )
    spellings = _find_spelling_variants(listings)
    place_key = ["freguesia", "place"]
    probes = listings.filter("price > 0").withColumns(
        {"own_block": F.xxhash64(*_BLOCKING_KEY), "patch": _density_bucket_key()}
    )
    return (
        probes.withColumn("spelling", F.col("place"))
        .unionByName(
            probes.filter(build_bitmap_filter(spellings, place_key)).join(
                spellings, place_key
            )
        )
        .withColumns(
            {
                "respelled": F.col("spelling") != F.col("place"),
                "place": F.col("spelling"),
            }
        )
        .withColumn(
            "door",
            _explode_door_keys(
                F.array("door", F.lit(_NO_DOOR)),
                F.array(F.lit(_NO_DOOR), F.lit(_ANY_DOOR)),
            ),
        )
        .withColumns({"strength": strength, "block": F.xxhash64(*_BLOCKING_KEY)})
        .select(
            "listing_id",
            *_CELL_KEY,
            "price",
            "own_block",
            "patch",
            "strength",
            "respelled",
        )
    )


def _build_size_bands(candidates: DataFrame) -> DataFrame:
    """Count listings (``adverts``) and build a floor area bitmap (``sizes``) per block and 64 sqm ``band``."""
    aggregates = (
        F.count("*").alias("adverts"),
        F.expr("bit_or(shiftleft(1L, int(sqm & 63))) AS sizes"),
    )
    return materialize(
        candidates.groupBy("block", F.shiftright("sqm", 6).alias("band")).agg(
            *aggregates
        ),
        compress=True,
    )


def _expand_to_nearby_sizes(
    probes: DataFrame, bands: DataFrame, tolerance: Column
) -> DataFrame:
    """Expand each probe into one row per floor area that is within ``tolerance`` and present in the band bitmaps."""
    min_sqm = F.col("sqm").cast("long") - tolerance
    max_sqm = F.col("sqm").cast("long") + tolerance
    is_self_match_only = (
        "block = own_block AND size = sqm AND adverts = bit_count(sizes)"
    )
    return (
        probes.withColumn(
            "band",
            F.explode(F.sequence(F.shiftright(min_sqm, 6), F.shiftright(max_sqm, 6))),
        )
        .join(bands, ["block", "band"])
        .withColumn("size", F.explode(F.sequence(min_sqm, max_sqm)))
        .filter(
            f"shiftright(size, 6) = band AND bit_get(sizes, int(size & 63)) = 1 AND NOT ({is_self_match_only})"
        )
        .withColumns(
            {
                "sqm": F.col("size").cast("int"),
                "sqm_gap": F.abs(F.col("size") - F.col("sqm")).cast("int"),
            }
        )
        .filter(F.col("sqm_gap") <= tolerance)
        .select(*probes.columns, "sqm_gap")
    )


def _find_nearest_price_candidates(
    candidates: DataFrame, probes: DataFrame, tolerance: Column
) -> DataFrame:
    """For each probed cell and rent, find the candidates at that rent and the nearest below and above, within tolerance.

    Each ``offer`` struct holds the minimum and maximum listing id at its rent, so self-matches can be skipped.
    """
    price_window = Window.partitionBy(*_CELL_KEY).orderBy("price")
    rents = candidates.unionByName(
        probes.select(*_CELL_KEY, "price", tolerance.alias("reach")),
        allowMissingColumns=True,
    )
    candidate = F.struct(
        "price",
        F.min("listing_id").alias("first_id"),
        F.max("listing_id").alias("last_id"),
    )
    neighbours = [
        F.expr(f"{window_fn}(offer) IGNORE NULLS").over(price_window)
        for window_fn in ("lag", "lead")
    ]
    return materialize(
        rents.groupBy(*_CELL_KEY, "price")
        .agg(
            F.when(F.count("listing_id") > 0, candidate).alias("offer"),
            F.max("reach").alias("reach"),
        )
        .withColumn("around", F.array_compact(F.array("offer", *neighbours)))
        .select(*_CELL_KEY, "price", "reach", F.explode("around").alias("offer"))
        .filter(_relative_rent_diff() <= F.col("reach"))
        .drop("reach"),
        compress=True,
    )
