"""Area boundary queries and spatial reports."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import boundaries, report, spatial
from rentroll.plans import loading, reporting
from rentroll.queries.marts import MART_SQL, read_mart_rows, create_warehouse_with_mart
from rentroll.queries.reports import AREA_REPORT_SQL, area_report_filtered
from rentroll.sources.inputs import read_table
from rentroll.sources.warehouse import Warehouse


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundary table rows, computed on the fly."""
    return boundaries.select_valid_features(
        boundaries.parse_features(read_table(spark, data_dir, "area_boundaries"))
    )


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the GeoJSON features into the boundary table, quarantining malformed or unnamed features."""
    return loading.load_boundaries(
        Warehouse.temporary(spark), read_table(spark, data_dir, "area_boundaries")
    )


_FEATURES_SQL = """
SELECT feature_id, doc ->> '$.properties.NOME' AS area_name, doc ->> '$.geometry.type' AS geometry_type,
       doc ->> '$.geometry' AS geometry,
       CASE geometry_type WHEN 'Polygon' THEN [(doc -> '$.geometry.coordinates')::DOUBLE[][][]]
                          WHEN 'MultiPolygon' THEN (doc -> '$.geometry.coordinates')::DOUBLE[][][][] END AS polygons
FROM (SELECT feature_id, try_cast(feature AS JSON) AS doc FROM area_boundaries)
WHERE json_type(doc, '$.properties.NOME') = 'VARCHAR'
"""
BOUNDARIES_SQL = f"""
SELECT feature_id, area_name, geometry_type, len(flatten(flatten(polygons)))::INT AS positions, geometry
FROM ({_FEATURES_SQL})
"""
NEIGHBOURS_SQL = f"""
WITH rings AS (SELECT area_name, unnest(flatten(polygons)) AS ring FROM ({_FEATURES_SQL})),
edges AS (SELECT area_name, unnest([list_sort([ring[i], ring[i + 1]]) FOR i IN range(1, len(ring))]) AS edge FROM rings)
SELECT DISTINCT a.area_name, b.area_name AS neighbour
FROM edges a JOIN edges b USING (edge) WHERE a.area_name != b.area_name AND edge[1] != edge[2]
"""


def boundary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected boundary features with their rejection reasons."""
    return boundaries.select_rejected_features(
        boundaries.parse_features(read_table(spark, data_dir, "area_boundaries"))
    )


BOUNDARY_REJECTS_SQL = f"""
SELECT *, CASE json_type(try_cast(feature AS JSON)) WHEN 'OBJECT' THEN 'no_name' ELSE 'not_a_feature' END AS reason
FROM area_boundaries ANTI JOIN ({_FEATURES_SQL}) USING (feature_id)
"""


def area_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map data with each area's value, label and boundary for each of the three report metrics."""
    warehouse = create_warehouse_with_mart(spark, data_dir)
    loading.load_boundaries(warehouse, read_table(spark, data_dir, "area_boundaries"))
    return reporting.build_area_map(warehouse, report.METRICS)


AREA_MAP_SQL = f"""
WITH metrics AS (
    SELECT freguesia, unnest(['avg_price', 'avg_sqm', 'number_of_listings']) AS metric,
           unnest([avg_price, avg_sqm, number_of_listings]) AS value
    FROM ({AREA_REPORT_SQL}))
SELECT metrics.*, format('{{:,}}', round(value)::BIGINT) AS label, feature_id, geometry_type, geometry
FROM metrics LEFT JOIN ({BOUNDARIES_SQL}) ON area_name = freguesia
"""


def neighbour_rent_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's average rent with that of its adjacent areas."""
    return spatial.compute_neighbour_rent_gap(
        report.summarize_by_area(read_mart_rows(spark, data_dir)),
        read_boundaries(spark, data_dir),
    )


NEIGHBOUR_RENT_GAP_SQL = f"""
WITH report AS ({AREA_REPORT_SQL})
SELECT own.freguesia, own.avg_price, count(other.avg_price)::INT AS neighbours,
       avg(other.avg_price) AS neighbour_avg_price, own.avg_price / nullif(avg(other.avg_price), 0) AS price_ratio
FROM report own LEFT JOIN ({NEIGHBOURS_SQL}) ON area_name = own.freguesia
LEFT JOIN report other ON other.freguesia = neighbour GROUP BY own.freguesia, own.avg_price
"""


def listing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listings per square kilometre by area and month."""
    return spatial.compute_listing_density(
        read_mart_rows(spark, data_dir), read_boundaries(spark, data_dir)
    )


LISTING_DENSITY_SQL = f"""
WITH measured AS (
    SELECT area_name, [p[2] FOR p IN polygon[1]] AS latitudes,
           [abs(list_sum([(r[i + 1][1] - r[i][1]) * (r[i + 1][2] + r[i][2]) FOR i IN range(1, len(r))])) / 2
            FOR r IN polygon] AS rings
    FROM (SELECT area_name, unnest(polygons) AS polygon FROM ({_FEATURES_SQL}))
), sizes AS (
    SELECT area_name AS geojson_name,
           sum((2 * rings[1] - list_sum(rings)) * 111.32 * 111.32
               * cos(radians((list_min(latitudes) + list_max(latitudes)) / 2))) AS area_km2
    FROM measured GROUP BY ALL
), counts AS (
    SELECT geojson_name, listing_year, listing_month, count(DISTINCT nullif(listing_id, '')) AS listings
    FROM ({MART_SQL}) GROUP BY ALL)
SELECT *, CASE WHEN area_km2 > 0 THEN listings / area_km2 END AS listings_per_km2
FROM counts LEFT JOIN sizes USING (geojson_name)
"""


def rent_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent areas of the same rent class into zones for a coarser map."""
    return spatial.assign_rent_zones(
        report.summarize_by_area(read_mart_rows(spark, data_dir)),
        read_boundaries(spark, data_dir),
    )


RENT_ZONES_SQL = f"""
WITH RECURSIVE classed AS (
    SELECT *, floor(avg_price / 250)::INT AS rent_class FROM ({AREA_REPORT_SQL}) WHERE avg_price IS NOT NULL
), links AS MATERIALIZED (
    SELECT area_name, neighbour FROM ({NEIGHBOURS_SQL}) JOIN classed a ON a.freguesia = area_name
    JOIN classed b ON b.freguesia = neighbour AND a.rent_class = b.rent_class
), reach(freguesia, reached) AS (
    SELECT freguesia, freguesia FROM classed
    UNION SELECT freguesia, neighbour FROM reach JOIN links ON area_name = reached)
SELECT reach.freguesia, rent_class, min(reached) AS zone_name, count(*)::INT AS zone_areas,
       sum(number_of_listings)::BIGINT AS zone_listings
FROM reach JOIN classed ON classed.freguesia = reached GROUP BY ALL
"""


def fill_map_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute rents missing from the filtered report by propagating values from adjacent areas."""
    return spatial.impute_missing_rents(
        area_report_filtered(spark, data_dir), read_boundaries(spark, data_dir)
    )
