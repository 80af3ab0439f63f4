"""Queries that export, preview and summarize the catalog."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.jobs import catalog as jobs
from lumenfold.operators import quality, reports
from lumenfold.plans.shared_sql import PHOTOS_SQL
from lumenfold.sources.catalog import read_catalog, write_catalog
from lumenfold.sources.storage import new_work_dir
from lumenfold.sources.tables import read_table, table_path


def catalog_parquet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the catalog as Parquet, partitioned by image format, and read it back."""
    return _round_trip_catalog(
        read_table(spark, sf_dir, "photo_catalog"), "parquet", "format"
    )


def catalog_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the catalog as CSV and read it back with the catalog schema."""
    return _round_trip_catalog(read_table(spark, sf_dir, "photo_catalog"), "csv")


def _round_trip_catalog(
    catalog: DataFrame, file_format: str, *partition_by: str
) -> DataFrame:
    output_dir = new_work_dir(catalog.sparkSession, "catalog")
    write_catalog(catalog, output_dir, file_format, partition_by)
    return read_catalog(catalog.sparkSession, output_dir, file_format)


WHOLE_CATALOG_SQL = "SELECT * FROM photo_catalog"


def preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five catalog rows."""
    return reports.preview(read_table(spark, sf_dir, "photo_catalog"))


PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY path, modified_at) AS row_no, * FROM photo_catalog QUALIFY row_no <= 5
"""


def catalog_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count photos by location, maker, hour, season, ISO and size category."""
    return jobs.build_catalog_report(spark, table_path(sf_dir, "photo_catalog"))


CATALOG_REPORT_SQL = f"""
WITH photos AS {PHOTOS_SQL},
items AS (
    SELECT 'maker' AS section, maker AS item FROM photos
    UNION ALL SELECT 'hour', hour(captured_at)::TEXT FROM photos
    UNION ALL SELECT 'season', ['DJF', 'MAM', 'JJA', 'SON', 'DJF'][month(captured_at) // 3 + 1] FROM photos
    UNION ALL SELECT 'iso', iso::TEXT FROM photos
    UNION ALL SELECT 'size_category', size_category FROM photos)
SELECT section, item, count(*) AS n FROM items WHERE item IS NOT NULL GROUP BY ALL
UNION ALL (
    SELECT 'hotspot', cell_lat || ',' || cell_lon, count(*) AS n FROM photos WHERE on_earth
    GROUP BY cell_lat, cell_lon ORDER BY n DESC, cell_lat, cell_lon LIMIT 20)
"""


def missing_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count photos with known dimensions that are missing an EXIF timestamp or a camera model."""
    return quality.missing_metadata(read_table(spark, sf_dir, "photo_catalog"))


MISSING_METADATA_SQL = """
SELECT count(*) AS n_photos, sum((datetime IS NULL)::INT)::BIGINT AS missing_datetime,
       sum((camera_model IS NULL)::INT)::BIGINT AS missing_camera
FROM photo_catalog WHERE width IS NOT NULL AND height IS NOT NULL
"""


def metadata_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing metadata fields by format and maker, with rollup subtotals and a grand total."""
    return quality.metadata_completeness(read_table(spark, sf_dir, "photo_catalog"))


METADATA_COMPLETENESS_SQL = f"""
SELECT CASE grouping(kind, maker) WHEN 0 THEN 'maker' WHEN 1 THEN 'format' ELSE 'total' END AS grain,
       coalesce(kind, 'ALL') AS file_format, coalesce(maker, 'ALL') AS maker, count(*) AS n,
       n - count(resolution) AS no_size, n - count(datetime) AS no_datetime, n - count(camera_model) AS no_model,
       n - count(iso) AS no_iso, count(*) FILTER (NOT located) AS no_position
FROM (SELECT *, coalesce(format, 'UNKNOWN') AS kind FROM {PHOTOS_SQL}) GROUP BY ROLLUP (kind, maker)
"""
