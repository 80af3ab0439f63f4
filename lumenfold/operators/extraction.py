"""Extract catalog metadata (size, camera, time and location) from image files in a single pass over each file."""

import io
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lumenfold import schemas
from lumenfold.functions.paths import file_name, is_image
from lumenfold.functions.positions import dms_to_decimal
from lumenfold.kernels.headers import HEADER_SCHEMA, read_header
from lumenfold.operators.distribution import join_without_content_shuffle
from lumenfold.operators.ranking import latest_per_key
from lumenfold.operators.rows import Record, map_rows
from lumenfold.sources.folders import ROOT_COLUMN, read_file_header

UNREADABLE_FILE_RECORD = {"error": "file could not be read"}


def filter_extensions(files: DataFrame) -> DataFrame:
    """Keep files with an image extension. Only the name is checked, so hidden and empty files are kept."""
    return files.filter(is_image())


def read_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its raw header fields. Unreadable files keep their row and do not fail the job.

    Files from a directory listing are opened in place, so only their headers are fetched, not their pixel data.
    """
    passthrough_cols = [
        column for column in files.columns if column not in ("content", ROOT_COLUMN)
    ]
    if ROOT_COLUMN in files.columns:
        files = files.withColumn("content", read_file_header(files.sparkSession))
    return map_rows(
        files,
        _read_header_from_content,
        inputs=["content"],
        outputs=HEADER_SCHEMA,
        keep=passthrough_cols,
    )


def extract_metadata(
    files: DataFrame, signed: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one catalog row per image file, with the ``carry`` columns appended. Supports streaming DataFrames.

    If ``signed`` is false, the hemisphere tags are ignored and all coordinates are positive.
    """
    derived_cols = {
        "file_name": file_name(),
        "latitude": dms_to_decimal(
            "latitude_dms", "latitude_hemisphere" if signed else None
        ),
        "longitude": dms_to_decimal(
            "longitude_dms", "longitude_hemisphere" if signed else None
        ),
    }
    headers = read_headers(filter_extensions(files))
    return headers.withColumns(derived_cols).selectExpr(
        *schemas.column_names(schemas.CATALOG_SCHEMA), *carry
    )


def get_latest_versions(catalog: DataFrame) -> DataFrame:
    """Return the latest catalog row for each path."""
    return latest_per_key(catalog, ["path"], "modified_at")


def filter_new_or_updated(incoming_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows that are new or strictly newer than in ``catalog`` (one row per path), and add their ``change_kind``."""
    joined = incoming_df.join(
        catalog.selectExpr("path", "modified_at AS stored_at"), "path", "left"
    )
    change_kind = "if(stored_at IS NULL, 'inserted', 'updated') AS change_kind"
    return joined.filter("stored_at IS NULL OR modified_at > stored_at").selectExpr(
        *incoming_df.columns, change_kind
    )


def extract_changes(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return the catalog row and ``change_kind`` of each new or updated image. No other files are opened."""
    images = filter_extensions(files)
    changed_df = filter_new_or_updated(
        images.select("path", "modified_at"), catalog
    ).drop("modified_at")
    return extract_metadata(
        join_without_content_shuffle(images, changed_df, "path"), carry=["change_kind"]
    )


def _read_header_from_content(file: Record) -> Record:
    return (
        UNREADABLE_FILE_RECORD
        if file["content"] is None
        else read_header(io.BytesIO(file["content"]))
    )
