"""Entity resolution: identify the listing ids that refer to the same home."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import epoch_minutes
from rentroll.functions.grouping import aggregate_by
from rentroll.functions.titles import plain_title
from rentroll.operators.components import connected_components
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.operators.running import with_running
from rentroll.session import limit_split_size
from rentroll.sources.scratch import frees_its_steps, materialize

_PROPERTY_KEY = ["freguesia", "title", "rooms", "sqm"]


@frees_its_steps
def relistings(current: DataFrame, max_gap_days: int = 150) -> DataFrame:
    """Find listings that started within ``max_gap_days`` after one with the same property key ended.

    The property key is area, title, rooms and floor area. The predecessor is the listing that ended most
    recently, with ties broken by smallest id. Start and end events share one timeline per home, which
    avoids a pairwise self-join.
    """
    listings = current.select(
        "listing_id", *_PROPERTY_KEY, "price", "first_seen", "last_seen"
    )
    with limit_split_size(current.sparkSession):
        listings = materialize(
            listings.withColumn("title", plain_title("title")), compress=True
        )
        listings = _prefilter_relisting_candidates(listings.filter("title != ''"))
    # Subtract from an arbitrary fixed timestamp so that min() picks the latest end event, then the smallest id.
    end_event = "struct(TIMESTAMP_NTZ '2000-01-01' - last_seen AS age, listing_id, last_seen, price)"
    events = listings.selectExpr(
        *_PROPERTY_KEY,
        f"stack(2, last_seen, {end_event}, first_seen, NULL) AS (at, ending)",
    )
    timeline = aggregate_by(
        events, [*_PROPERTY_KEY, "at"], F.min("ending").alias("ending")
    )
    gap = F.col("at") - F.col("previous.last_seen")
    predecessors = materialize(
        with_running(
            timeline,
            _PROPERTY_KEY,
            "at",
            epoch_minutes("at"),
            before={"previous": ("min", F.col("ending"))},
        )
        .filter(gap <= F.make_dt_interval(F.lit(max_gap_days)))
        .select(
            *_PROPERTY_KEY,
            F.col("at").alias("first_seen"),
            "previous",
            F.extract(F.lit("DAY"), gap).alias("gap_days"),
        )
    )
    return listings.join(predecessors, [*_PROPERTY_KEY, "first_seen"]).selectExpr(
        "listing_id",
        "previous.listing_id AS previous_id",
        "freguesia",
        "gap_days",
        "price",
        "previous.price AS previous_price",
    )


def _prefilter_relisting_candidates(listings: DataFrame) -> DataFrame:
    """Keep all listings of homes where one listing started after another ended. May include false positives."""
    hashed = listings.withColumn("home", F.xxhash64(*_PROPERTY_KEY))
    homes = hashed.groupBy("home").agg(
        (F.min("last_seen") < F.max("first_seen")).alias("came_back")
    )
    return hashed.filter(build_bitmap_filter(homes.filter("came_back"), ["home"])).drop(
        "home"
    )


@frees_its_steps
def home_clusters(observations: DataFrame) -> DataFrame:
    """Assign each listing a ``home_id`` (the smallest id in its cluster) and ``home_size`` (the number of ids).

    Two ids are linked if they were ever observed with the same area, title, rooms, floor area and rent,
    and each connected component is one home. Ids that share a match key are linked only to the smallest
    of them, which yields the same components as linking all pairs.
    """
    match_key = [*_PROPERTY_KEY, "price"]
    versions = observations.select("listing_id", *match_key).distinct()
    versions = materialize(
        versions.withColumn("title", plain_title("title")), compress=True
    )
    id_bounds = (F.min("listing_id").alias("a"), F.max("listing_id").alias("z"))
    shared_keys = materialize(
        aggregate_by(versions.filter(F.col("title") != ""), match_key, *id_bounds)
        .filter("a != z")
        .drop("z")
    )
    homes = connected_components(
        versions.join(shared_keys, match_key).selectExpr("a", "listing_id AS b")
    )
    return (
        versions.select("listing_id")
        .distinct()
        .join(homes.withColumnRenamed("node", "listing_id"), "listing_id", "left")
        .selectExpr(
            "listing_id",
            "coalesce(component, listing_id) AS home_id",
            "coalesce(size, 1) AS home_size",
        )
    )
