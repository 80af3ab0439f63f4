"""Queries that run a streaming job over all available data in a table and return the output it wrote."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.plans.shared_sql import PHOTOS_SQL
from lumenfold.sources.storage import new_work_dir
from lumenfold.sources.tables import read_table, stream_table
from lumenfold.streaming import catalog, classifier


def stream_catalog_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract metadata from image files as they arrive, and append it to the catalog exactly once."""
    return catalog.ingest_files(
        stream_table(spark, sf_dir, "photo_files"), new_work_dir(spark, "ingest")
    ).catch_up()


def stream_catalog_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest record for each file into the catalog, handling duplicates and late-arriving versions."""
    return catalog.upsert_catalog(
        stream_table(spark, sf_dir, "photo_catalog"), new_work_dir(spark, "upsert")
    ).catch_up()


CURRENT_CATALOG_SQL = """
SELECT * FROM photo_catalog QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
"""


def stream_daily_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track daily counts of incoming photos that are unreadable, missing metadata or geotagged."""
    records = stream_table(spark, sf_dir, "photo_catalog")
    return catalog.daily_coverage(records, new_work_dir(spark, "coverage")).catch_up()


DAILY_COVERAGE_SQL = f"""
SELECT modified_at::DATE AS file_day, count(*) AS n_photos, count(resolution) AS n_sized,
       count(resolution) FILTER (datetime IS NULL) AS missing_datetime,
       count(resolution) FILTER (camera_model IS NULL) AS missing_camera, count(*) FILTER (located) AS n_located
FROM (SELECT DISTINCT ON (path, modified_at) * FROM {PHOTOS_SQL}) GROUP BY file_day
"""


def stream_geo_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running photo count per one-degree grid cell, for a live hotspot map."""
    return catalog.geo_cells(
        stream_table(spark, sf_dir, "photo_catalog"), new_work_dir(spark, "cells")
    ).catch_up()


GEO_CELLS_SQL = f"""
SELECT cell_lat, cell_lon, count(*) AS n, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
       max(modified_at) AS last_modified_at
FROM {PHOTOS_SQL} WHERE on_earth GROUP BY ALL
"""


def stream_classify_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify image files with the best saved model as they arrive."""
    images = stream_table(spark, sf_dir, "class_images")
    models = read_table(spark, sf_dir, "saved_models")
    return (
        classifier.classify_images(images, models, new_work_dir(spark, "verdicts"))
        .catch_up()
        .drop("logits")
    )


def stream_training_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the running loss and accuracy per run and epoch."""
    batches = stream_table(spark, sf_dir, "train_batches")
    return classifier.training_progress(
        batches, new_work_dir(spark, "progress")
    ).catch_up()
