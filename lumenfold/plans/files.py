"""Queries on the raw files of the photo collection."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.jobs import catalog as jobs
from lumenfold.operators import inventory
from lumenfold.plans.shared_sql import IS_IMAGE_SQL
from lumenfold.sources.storage import new_work_dir
from lumenfold.sources.tables import read_table, table_path


def ingest_image_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the whole folder tree into an image store, verify every copy, and return the manifest."""
    files = read_table(spark, sf_dir, "photo_files")
    return jobs.ingest_image_store(
        spark, files, new_work_dir(spark, "image-store")
    ).drop("load_no")


STORE_MANIFEST_SQL = """
SELECT path, if(content IS NULL, 'unreadable', 'stored') AS status, modified_at,
       octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM photo_files
"""


def build_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract dimensions, camera, time and GPS metadata from the raw files and write the catalog."""
    files = read_table(spark, sf_dir, "photo_files")
    return jobs.build_catalog(spark, files, new_work_dir(spark, "catalog")).drop(
        "modified_at"
    )


def refresh_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an incrementally refreshed copy of the catalog, extracting metadata only from new and changed files."""
    files = read_table(spark, sf_dir, "photo_files")
    return jobs.refresh_catalog(
        spark,
        files,
        table_path(sf_dir, "photo_catalog"),
        new_work_dir(spark, "catalog"),
    )


def profile_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the raw files: totals, missing metadata, sizes, histograms and photos per year."""
    return jobs.profile_folder(spark, read_table(spark, sf_dir, "photo_files"))


def map_photo_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the geotagged photos among the raw files, with coverage counts and the map centre."""
    return jobs.map_photo_locations(spark, read_table(spark, sf_dir, "photo_files"))


def file_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare file extensions with detected formats, and count the headers that contain image dimensions."""
    return inventory.file_format_audit(read_table(spark, sf_dir, "photo_files"))


def scan_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively list and read all image files."""
    return jobs.scan_images(spark, read_table(spark, sf_dir, "photo_files"))


SCAN_IMAGES_SQL = f"""
SELECT path, regexp_replace(path, '/?[^/]*$', '') AS folder, split_part(path, '/', -1) AS file_name, modified_at,
       octet_length(content) AS n_bytes, md5(content) AS content_md5
FROM photo_files WHERE {IS_IMAGE_SQL}
"""


def folder_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each folder's file count, image count and first five file names."""
    return inventory.folder_inventory(read_table(spark, sf_dir, "photo_files"))


FOLDER_INVENTORY_SQL = f"""
SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, count(*) AS n_files,
       count_if({IS_IMAGE_SQL})::BIGINT AS n_images, list_sort(list(split_part(path, '/', -1)))[1:5] AS first_names
FROM photo_files GROUP BY folder
"""
