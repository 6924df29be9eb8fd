"""Data quality queries for the raw listings and lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import quality
from rentroll.queries.maps import BOUNDARIES_SQL, read_boundaries
from rentroll.queries.marts import TYPED_ROWS_SQL
from rentroll.sources.inputs import read_table


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values per raw column and month to detect extraction regressions."""
    return quality.profile_columns(read_table(spark, data_dir, "raw_listings"))


COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT date_trunc('month', scraped_at)::DATE AS month, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows, count(*) FILTER (len({column}) = 0) AS empty_rows,
           count(DISTINCT {column}) AS distinct_values
    FROM raw_listings GROUP BY ALL
    """ for column in ("id", "price", "title", "detail", "tags", "freguesia"))


def misread_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted rows whose price or floor area is misparsed because staging ignores decimal and thousands separators."""
    return quality.find_misparsed_numbers(read_table(spark, data_dir, "raw_listings"))


_NUMBER_PATTERN = r"([0-9]+(?:[.\xa0][0-9]{3})*(?:,[0-9]+)?)"
MISREAD_NUMBERS_SQL = f"""
WITH readings AS (
    SELECT listing_id, scraped_at, unnest(['price', 'sqm']) AS field, unnest([price, sqm]) AS staged_value,
           unnest([regexp_extract(price_text, '{_NUMBER_PATTERN}', 1), regexp_extract(details, '{_NUMBER_PATTERN} m²', 1)]) AS written
    FROM ({TYPED_ROWS_SQL}) WHERE accepted)
SELECT * EXCLUDE (written),
       try_cast(replace(regexp_replace(written, '[^0-9,]', '', 'g'), ',', '.') AS DOUBLE) AS local_value
FROM readings WHERE staged_value != local_value
"""


def detail_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize detail snippet patterns and their rejected row counts, to help keep the parser up to date."""
    return quality.summarize_detail_patterns(
        read_table(spark, data_dir, "raw_listings")
    )


DETAIL_VOCABULARY_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM ({TYPED_ROWS_SQL}))
SELECT regexp_replace(snippet, '[0-9]+', '#', 'g') AS pattern, count(*) AS snippets,
       count(DISTINCT nullif(listing_id, '')) AS listings,
       count(DISTINCT row_no) FILTER (NOT accepted) AS rejected_rows,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM (SELECT *, unnest(detail) AS snippet FROM numbered) WHERE snippet IS NOT NULL GROUP BY ALL
"""


def area_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slugs and area names that cause the mart or map joins to silently drop or duplicate rows."""
    raw_df = read_table(spark, data_dir, "raw_listings", spread=False)
    return quality.audit_area_names(
        raw_df,
        read_table(spark, data_dir, "freguesia_map"),
        read_boundaries(spark, data_dir),
    )


NAME_AUDIT_SQL = f"""
WITH features AS ({BOUNDARIES_SQL})
SELECT 'null_slug' AS finding, '' AS value, count(*) AS occurrences
FROM raw_listings WHERE freguesia IS NULL HAVING count(*) > 0
UNION ALL SELECT 'unmapped_slug', freguesia, count(*)
FROM raw_listings ANTI JOIN freguesia_map ON slug = freguesia WHERE freguesia IS NOT NULL GROUP BY 2
UNION ALL SELECT 'repeated_slug', slug, count(*) FROM freguesia_map GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shared_name', geojson, count(DISTINCT slug) AS n FROM freguesia_map GROUP BY 2 HAVING n > 1
UNION ALL SELECT 'no_boundary', geojson, count(*)
FROM freguesia_map ANTI JOIN features ON geojson = area_name GROUP BY 2
UNION ALL SELECT 'repeated_boundary', area_name, count(*) FROM features GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'unused_boundary', area_name, count(*)
FROM features ANTI JOIN freguesia_map ON geojson = area_name GROUP BY 2
"""
