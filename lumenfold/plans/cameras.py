"""Queries on camera makers, models and settings."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import cameras, quality
from lumenfold.plans.shared_sql import PHOTOS_SQL
from lumenfold.sources.tables import read_table


def device_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank camera makers by photo count, with each maker's share of the collection."""
    return cameras.device_profile(read_table(spark, sf_dir, "photo_catalog"))


DEVICE_PROFILE_SQL = f"""
SELECT maker, count(*) AS n, n / sum(n) OVER () AS photo_share, rank() OVER (ORDER BY n DESC) AS ranking
FROM {PHOTOS_SQL} GROUP BY maker
"""


def top_models_per_maker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most used camera models for each maker."""
    return cameras.top_models_per_maker(read_table(spark, sf_dir, "photo_catalog"))


TOP_MODELS_PER_MAKER_SQL = f"""
SELECT maker, model, row_number() OVER (PARTITION BY maker ORDER BY count(*) DESC, model) AS ranking, count(*) AS n,
       n / sum(n) OVER (PARTITION BY maker) AS share_of_maker
FROM {PHOTOS_SQL} GROUP BY maker, model QUALIFY ranking <= 5
"""


def maker_share_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each maker's share of photos per year, alongside its share in the previous year."""
    return cameras.maker_share_by_year(read_table(spark, sf_dir, "photo_catalog"))


MAKER_SHARE_BY_YEAR_SQL = f"""
WITH shares AS (
    SELECT year(captured_at) AS capture_year, maker, count(*) AS n,
           n / sum(n) OVER (PARTITION BY capture_year) AS year_share
    FROM {PHOTOS_SQL} WHERE captured_at IS NOT NULL GROUP BY capture_year, maker)
SELECT this.*,
       CASE WHEN this.capture_year - 1 IN (SELECT capture_year FROM shares)
            THEN coalesce(earlier.year_share, 0) END AS previous_share
FROM shares AS this
LEFT JOIN shares AS earlier ON earlier.maker = this.maker AND earlier.capture_year = this.capture_year - 1
"""


def iso_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of ISO settings."""
    return quality.iso_distribution(read_table(spark, sf_dir, "photo_catalog"))


ISO_DISTRIBUTION_SQL = """
SELECT iso, count(*) AS n, n / sum(n) OVER () AS photo_share,
       sum(n) OVER (ORDER BY iso) / sum(n) OVER () AS cumulative_share
FROM photo_catalog WHERE iso IS NOT NULL GROUP BY iso
"""


def iso_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean and median ISO by maker and hour of day."""
    return quality.iso_by_hour(read_table(spark, sf_dir, "photo_catalog"))


ISO_BY_HOUR_SQL = f"""
SELECT maker, hour(captured_at) AS capture_hour, count(*) AS n, avg(iso) AS mean_iso, median(iso) AS median_iso
FROM {PHOTOS_SQL} WHERE captured_at IS NOT NULL AND iso IS NOT NULL GROUP BY ALL
"""


def camera_quality_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute median resolution, ISO and focal length per camera model."""
    return quality.camera_quality_profile(read_table(spark, sf_dir, "photo_catalog"))


CAMERA_QUALITY_PROFILE_SQL = f"""
SELECT maker, model, count(*) AS n, median(resolution) AS median_resolution, median(iso) AS median_iso,
       median(focal_length) FILTER (isfinite(focal_length)) AS median_focal_length,
       count(*) FILTER (resolution >= 5000000) AS n_high
FROM {PHOTOS_SQL} GROUP BY ALL
"""


def approx_quality_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of resolution, ISO and focal length per maker."""
    return quality.approx_quality_quantiles(read_table(spark, sf_dir, "photo_catalog"))
