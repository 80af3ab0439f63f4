"""Jobs that ingest image files and build, refresh and report on their metadata catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import geo, inventory, reports
from lumenfold.operators.extraction import (
    get_latest_versions,
    extract_changes,
    extract_metadata,
    filter_new_or_updated,
)
from lumenfold.sources.catalog import get_keyed_catalog, read_catalog, write_catalog
from lumenfold.sources.folders import (
    ROOT_COLUMN,
    FileSource,
    read_file_content,
    load_file_table,
)
from lumenfold.sources.image_store import ImageStore
from lumenfold.sources.keyed_table import KeyedTable
from lumenfold.sources.storage import checkpoint
from lumenfold.sources.versions import has_version


def scan_images(spark: SparkSession, images: FileSource) -> DataFrame:
    """Recursively list and read all image files, including hidden and empty ones."""
    return inventory.scan_images(load_file_table(spark, images))


def ingest_image_store(
    spark: SparkSession, images: FileSource, store: str
) -> DataFrame:
    """Load every file in a directory tree into an image store, verify each copy, and return the stored manifest.

    Any job that accepts an image directory also accepts the store. Subsequent loads write only the changes.
    """
    files = load_file_table(spark, images)
    if ROOT_COLUMN in files.columns:
        return ImageStore(spark, store).load(
            files.drop("content"), read_file_content(spark)
        )
    return ImageStore(spark, store).load(files)


def build_catalog(
    spark: SparkSession,
    images: FileSource,
    output: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Extract image metadata, write it to ``output/parquet`` and ``output/csv``, and return the written rows.

    The files are read once; the CSV is derived from the Parquet output. A rerun overwrites both. See
    ``write_catalog`` for ``partition_by``.
    """
    write_catalog(
        extract_metadata(load_file_table(spark, images)),
        f"{output}/parquet",
        partition_by=partition_by,
    )
    catalog = read_catalog(spark, f"{output}/parquet")
    write_catalog(catalog, f"{output}/csv", "csv")
    return catalog


def refresh_catalog(
    spark: SparkSession, images: FileSource, catalog: str, output: str | None = None
) -> DataFrame:
    """Upsert new and changed images into a Parquet catalog and return its rows with their ``change_kind``.

    Only changed rows are written, either in place or to a copy at ``output``. The copy is required for an unversioned
    dataset or a table that a stream appends to. Readers see the previous snapshot until the changes are committed,
    and an interrupted run is safe to retry. No rows are deleted.
    """
    table = get_keyed_catalog(output or catalog)
    if not has_version(spark, table.location):
        if table.location == catalog:
            raise ValueError(
                f"other writers may append to {catalog}; give an output folder for the refreshed copy"
            )
        table.upsert(get_latest_versions(read_catalog(spark, catalog)))
    elif table.location != catalog:
        _apply_changes(
            filter_new_or_updated(
                get_latest_versions(read_catalog(spark, catalog)), table.read(spark)
            ),
            table,
        )
    existing = table.read(spark)
    changes = _apply_changes(
        extract_changes(existing, load_file_table(spark, images)), table
    )
    return (
        existing.join(changes, "path", "left_anti")
        .selectExpr("*", "'kept' AS change_kind")
        .unionByName(changes)
    )


def _apply_changes(changes: DataFrame, table: KeyedTable) -> DataFrame:
    changes = checkpoint(changes)
    if not changes.isEmpty():
        table.upsert(changes.drop("change_kind"))
    return changes


def profile_folder(spark: SparkSession, images: FileSource) -> DataFrame:
    """Profile raw image files without writing a catalog."""
    return reports.folder_profile(extract_metadata(load_file_table(spark, images)))


def map_photo_locations(spark: SparkSession, images: FileSource) -> DataFrame:
    """Build map data from raw image files: geotagged photos, coverage counts and the map centre."""
    catalog = extract_metadata(load_file_table(spark, images))
    return geo.map_points(
        checkpoint(catalog.select("path", "width", "height", "latitude", "longitude"))
    )


def build_catalog_report(
    spark: SparkSession, catalog: str, file_format: str = "parquet"
) -> DataFrame:
    """Summarize a stored catalog by location, camera, capture time and quality."""
    return reports.catalog_report(read_catalog(spark, catalog, file_format))
