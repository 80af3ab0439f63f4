"""Read and write the photo catalog as Parquet or CSV."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lumenfold import schemas
from lumenfold.sources.keyed_table import KeyedTable
from lumenfold.sources.partitions import publish_partitioned
from lumenfold.sources.storage import Folder
from lumenfold.sources.versions import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    resolve_current_path,
    has_version,
    publish,
)

# Lossless standard CSV: quotes are doubled, whitespace is kept, null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **MICROSECOND_TIMESTAMP_OPTIONS,
}
# Spark's reader distinguishes "" from an empty field only if nullValue is non-empty. This sentinel is never written.
CSV_NULL_SENTINEL = uuid.uuid4().hex

STREAM_METADATA_DIR = "_spark_metadata"


def from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Create a catalog DataFrame from externally produced metadata dictionaries. Missing keys become null."""
    columns = schemas.column_names(schemas.CATALOG_SCHEMA)
    return spark.createDataFrame(
        [tuple(map(record.get, columns)) for record in records], schemas.CATALOG_SCHEMA
    )


def write_catalog(
    catalog: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a catalog as ``parquet`` or ``csv``, superseding the previous version at that location.

    Parquet output can be partitioned by low-cardinality columns, such as ``format`` or ``camera_make``. It reads back
    identically, but filters on those columns benefit from partition pruning.
    """
    if not _is_csv(file_format):
        publish_partitioned(catalog, location, partition_by)
    elif partition_by:
        raise ValueError("only a Parquet catalog can be partitioned")
    else:
        publish(catalog, location, "csv", **CSV_OPTIONS)


def read_catalog(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the current catalog written by any of this library's jobs, or a plain dataset with the catalog schema."""
    reader = spark.read.schema(schemas.CATALOG_SCHEMA)
    if _is_csv(file_format):
        reader = reader.options(
            **CSV_OPTIONS, multiLine=True, nullValue=CSV_NULL_SENTINEL
        )
        return reader.csv(
            resolve_current_path(spark, location), enforceSchema=False, mode="FAILFAST"
        )
    if has_version(spark, location):
        if Folder(spark, location).exists(STREAM_METADATA_DIR):
            raise ValueError(
                f"{location} holds both versions of a catalog and the appends of a stream"
            )
        return get_keyed_catalog(location).read(spark)
    return reader.parquet(resolve_current_path(spark, location))


def get_keyed_catalog(location: str) -> KeyedTable:
    """Return a Parquet catalog as a ``KeyedTable`` that keeps the latest row for each path."""
    return KeyedTable(location, schemas.CATALOG_SCHEMA, ["path"], "modified_at")


def _is_csv(file_format: str) -> bool:
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"a catalog is stored as parquet or csv, not as {file_format}")
    return file_format == "csv"
