"""Market segments: k-means over floor area, rooms and rent per square metre."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.models.storage import overwrite_table
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse

_FEATURES = ("ln(sqm)", "double(rooms)", "ln(price / sqm)")


def train(
    warehouse: Warehouse, listings: DataFrame, num_segments: int = 6, seed: int = 0
) -> None:
    """Cluster the listings, number the segments by ascending mean rent, and overwrite the ``segment_model`` table.

    Each row holds a segment's centre and the feature scaling parameters. Listings with identical
    features are clustered as one weighted point.
    """
    means, stddevs, count = listings.agg(
        F.array(*[F.expr(f"avg({feature})") for feature in _FEATURES]),
        F.array(
            *[
                F.expr(f"if(min({feature}) < max({feature}), stddev_pop({feature}), 0)")
                for feature in _FEATURES
            ]
        ),
        F.count("*"),
    ).first()
    if not count:
        raise ValueError("there are no listings to divide into segments")
    points = materialize(
        listings.groupBy("price", "rooms", "sqm")
        .agg(F.count("*").alias("weight"))
        .withColumn("point", _standardize_features(means, stddevs))
    )
    centres = [row.point for row in points.head(num_segments + 1)]
    if len(centres) > num_segments:
        kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="weight", maxIter=50, tol=0.03
        )
        model = kmeans.fit(
            points.select(array_to_vector("point").alias("features"), "weight")
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
    centres = _reassign_empty_centres(points, centres, num_segments)
    overwrite_table(
        warehouse,
        "segment_model",
        [(i, centre, means, stddevs) for i, centre in enumerate(centres, 1)],
    )


def assign(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Add a ``segment`` column that assigns each listing to the nearest stored cluster centre."""
    model = sorted(warehouse.read("segment_model").collect())
    scaled = listings.withColumn(
        "point", _standardize_features(model[0].means, model[0].deviations)
    )
    return scaled.withColumn(
        "segment", _nearest_centre([row.centre for row in model])["centre"] + 1
    ).drop("point")


def _standardize_features(means: Sequence[float], stddevs: Sequence[float]) -> Column:
    stats = zip(_FEATURES, means, stddevs, strict=True)
    return F.array(
        *[
            (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in stats
        ]
    )


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the squared ``distance`` from ``point`` to the nearest centre, and that ``centre``'s index."""
    candidates = []
    for i, centre in enumerate(centres):
        distance = " + ".join(
            f"pow(point[{dim}] - double('{value!r}'), 2)"
            for dim, value in enumerate(centre)
        )
        candidates.append(f"struct({distance} AS distance, {i} AS centre)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _reassign_empty_centres(
    points: DataFrame, centres: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Return the centres of non-empty clusters, sorted by ascending mean price.

    Empty clusters are reseeded at the points farthest from their nearest centre.
    """
    mean_price = F.expr("sum(double(price) * weight) / sum(weight)")
    while True:
        assigned = points.withColumn("nearest", _nearest_centre(centres))
        clusters = (
            assigned.groupBy("nearest.centre")
            .agg(mean_price, F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centres = [centres[i] for i, _, _ in sorted(clusters, key=lambda row: row[1])]
        farthest = max(candidate for _, _, candidate in clusters)
        if len(centres) == num_segments or farthest.distance == 0:
            return centres
        centres.append(farthest.point)
