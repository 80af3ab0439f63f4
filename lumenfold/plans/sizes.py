"""Queries on image dimensions."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import sizes
from lumenfold.plans.shared_sql import PHOTOS_SQL
from lumenfold.sources.tables import read_table


def photo_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pixel count, aspect ratio and size category of each photo with known dimensions."""
    photos = sizes.with_dimensions(read_table(spark, sf_dir, "photo_catalog"))
    return photos.select(
        "path",
        "modified_at",
        "width",
        "height",
        "resolution",
        "aspect_ratio",
        "size_category",
    )


PHOTO_DIMENSIONS_SQL = f"""
SELECT path, modified_at, width, height, resolution, aspect_ratio, size_category
FROM {PHOTOS_SQL} WHERE resolution IS NOT NULL
"""


def size_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count photos by size category: low, medium or high resolution."""
    return sizes.size_category_counts(read_table(spark, sf_dir, "photo_catalog"))


SIZE_CATEGORY_COUNTS_SQL = f"""
SELECT size_category, count(*) AS n, row_number() OVER (ORDER BY n DESC, size_category) AS ranking
FROM {PHOTOS_SQL} WHERE resolution IS NOT NULL GROUP BY size_category
"""


def top_resolutions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 most frequent pixel counts."""
    return sizes.top_resolutions(read_table(spark, sf_dir, "photo_catalog"))


TOP_RESOLUTIONS_SQL = f"""
SELECT resolution, count(*) AS n, row_number() OVER (ORDER BY n DESC, resolution) AS ranking
FROM {PHOTOS_SQL} WHERE resolution IS NOT NULL GROUP BY resolution QUALIFY ranking <= 10
"""

# Template: format with ``value``, the column to bin, and ``n_bins``.
HISTOGRAM_SQL = """(
WITH measured AS (SELECT {value}::DOUBLE AS value FROM photos WHERE {value} IS NOT NULL),
ends AS (
    SELECT CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
           coalesce(min(value) - margin, 0) AS low, coalesce(max(value) + margin, 1) AS high
    FROM measured),
bins AS (
    SELECT bin, bin * ((high - low) / {n_bins}) + low AS lo,
           CASE WHEN bin = {n_bins} - 1 THEN high ELSE (bin + 1) * ((high - low) / {n_bins}) + low END AS hi
    FROM (SELECT *, unnest(range({n_bins})) AS bin FROM ends))
SELECT {n_bins}::BIGINT AS n_bins, bin, lo, hi, count(value) AS n
FROM bins LEFT JOIN measured ON value >= lo AND (value < hi OR bin = {n_bins} - 1) GROUP BY ALL)"""


def resolution_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of pixel counts with 20 equal-width bins."""
    return sizes.resolution_histogram(read_table(spark, sf_dir, "photo_catalog"))


RESOLUTION_HISTOGRAM_SQL = f"""
WITH photos AS {PHOTOS_SQL} SELECT bin, lo, hi, n FROM {HISTOGRAM_SQL.format(value="resolution", n_bins=20)}
"""


def aspect_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute histograms of aspect ratios with 20 and 10 equal-width bins."""
    return sizes.aspect_histogram(read_table(spark, sf_dir, "photo_catalog"))


ASPECT_HISTOGRAM_SQL = f"""
WITH photos AS {PHOTOS_SQL}
SELECT * FROM {HISTOGRAM_SQL.format(value="aspect_ratio", n_bins=20)}
UNION ALL SELECT * FROM {HISTOGRAM_SQL.format(value="aspect_ratio", n_bins=10)}
"""
