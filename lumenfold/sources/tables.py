"""The collection's Parquet tables, each stored as ``NAME.parquet`` (a file or directory) under one root directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumenfold import schemas

TABLE_SCHEMAS = {
    "photo_files": schemas.PHOTO_FILES_SCHEMA,
    "photo_catalog": schemas.CATALOG_SCHEMA,
    "class_images": schemas.CLASS_IMAGES_SCHEMA,
    "label_files": schemas.LABEL_FILES_SCHEMA,
    "photo_labels": schemas.PHOTO_LABELS_SCHEMA,
    "rgb_images": schemas.RGB_IMAGES_SCHEMA,
    "photo_features": schemas.PHOTO_FEATURES_SCHEMA,
    "saved_models": schemas.SAVED_MODELS_SCHEMA,
    "training_runs": schemas.TRAINING_RUNS_SCHEMA,
    "epoch_metrics": schemas.EPOCH_METRICS_SCHEMA,
    "train_batches": schemas.TRAIN_BATCHES_SCHEMA,
    "eval_scores": schemas.EVAL_SCORES_SCHEMA,
    "photo_tags": schemas.PHOTO_TAGS_SCHEMA,
    "class_keywords": schemas.CLASS_KEYWORDS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    # The file source rejects the path of a single file, but accepts a glob pattern that matches it.
    return stream_parquet(spark, table_path(folder, f"{{{name}}}"), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, location: str, schema: str, bytes_per_core: int = 1 << 30
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. A backlog runs as separately committed micro-batches."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    reader = reader.option(
        "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
    )
    return reader.schema(schema).parquet(location)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow avoids running a job on the Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)
