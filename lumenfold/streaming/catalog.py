"""Streaming jobs that maintain the catalog and its live aggregates."""

from pyspark.sql import DataFrame

from lumenfold.operators import geo, quality
from lumenfold.operators.extraction import extract_metadata
from lumenfold.streaming.sinks import StreamJob, build_append_job, build_upsert_job


def ingest_files(files: DataFrame, output: str) -> StreamJob:
    """Extract metadata from each incoming image file and append it to the catalog exactly once."""
    return build_append_job(extract_metadata(files), output)


def upsert_catalog(records: DataFrame, output: str) -> StreamJob:
    """Upsert the latest record for each path, tolerating duplicate and out-of-order extraction records."""
    return build_upsert_job(records, output, ["path"], "modified_at")


def daily_coverage(records: DataFrame, output: str) -> StreamJob:
    """Maintain counts of photos that have dimensions, lack metadata or have coordinates, per modification date."""
    return build_upsert_job(quality.daily_coverage(records), output, ["file_day"])


def geo_cells(records: DataFrame, output: str, cell_degrees: float = 1.0) -> StreamJob:
    """Maintain the photo count, centroid and latest modification time per grid cell, for a live hotspot map."""
    return build_upsert_job(
        geo.cell_counts(records, cell_degrees, "max(modified_at) AS last_modified_at"),
        output,
        geo.CELL_COLUMNS,
    )
