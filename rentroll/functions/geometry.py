"""GeoJSON polygons as nested arrays: a polygon is an array of rings of [longitude, latitude] positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_TYPES = ("Polygon", "MultiPolygon")

_KM_PER_DEGREE = 111.32
_POLYGON_SCHEMA = "array<array<array<double>>>"


def parse_polygons(geometry_type_col: str, geometry_col: str) -> Column:
    """Parse a Polygon or MultiPolygon JSON string into an array of polygons; null for other geometry types."""
    polygon = F.from_json(geometry_col, f"coordinates {_POLYGON_SCHEMA}")["coordinates"]
    multipolygon = F.from_json(geometry_col, f"coordinates array<{_POLYGON_SCHEMA}>")[
        "coordinates"
    ]
    geometry_type = F.col(geometry_type_col)
    return F.when(geometry_type == "Polygon", F.array(polygon)).when(
        geometry_type == "MultiPolygon", multipolygon
    )


def count_positions(polygons: Column) -> Column:
    """Count the positions across all rings in an array of polygons."""
    return F.array_size(F.flatten(F.flatten(polygons)))


def ring_edges(ring: Column) -> Column:
    """Return a ring's edges as structs of consecutive ``start`` and ``end`` points, each with ``x`` and ``y``."""
    points = F.transform(
        ring,
        lambda position: F.struct(
            F.get(position, 0).alias("x"), F.get(position, 1).alias("y")
        ),
    )
    edge_count = F.greatest(F.array_size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(points, 1, edge_count),
        F.slice(points, 2, edge_count),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def polygon_area_km2(polygon: Column) -> Column:
    """Compute a polygon's area excluding holes, using an equirectangular approximation at its mid-latitude."""
    signed_areas = F.transform(
        polygon, lambda ring, i: _ring_area(ring) * F.when(i == 0, 1).otherwise(-1)
    )
    latitudes = F.transform(F.get(polygon, 0), lambda position: F.get(position, 1))
    mid_latitude = (F.array_min(latitudes) + F.array_max(latitudes)) / 2
    return _array_sum(signed_areas) * _KM_PER_DEGREE**2 * F.cos(F.radians(mid_latitude))


def _ring_area(ring: Column) -> Column:
    """Apply the shoelace formula, using the ring's first position as the origin to keep small areas precise."""
    x0, y0 = (F.get(F.get(ring, 0), axis) for axis in (0, 1))

    def cross_product(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        return (start["x"] - x0) * (end["y"] - y0) - (end["x"] - x0) * (start["y"] - y0)

    return F.abs(_array_sum(F.transform(ring_edges(ring), cross_product))) / 2


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
