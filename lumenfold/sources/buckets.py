"""Read and write bucketed Parquet datasets by path.

A join on the bucket column shuffles only the other side, not the bucketed dataset.
Spark stores bucketing metadata only in its catalog, so a dataset is registered temporarily to write or open it.
"""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from lumenfold.functions.sql import string_literal


def write_buckets(frame: DataFrame, location: str, key: str, n_buckets: int) -> None:
    """Write a new bucketed dataset. Repartition by the same key and bucket count first to get one file per bucket."""
    with _temp_external_table(frame.sparkSession) as table_name:
        writer = frame.write.bucketBy(n_buckets, key)
        writer.saveAsTable(
            table_name,
            "parquet",
            path=location,
            **{"parquet.page.size.row.check.min": 1},
        )


def read_bucketed_table(
    spark: SparkSession, location: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read the dataset at a path, or all datasets matching a glob pattern, as one bucketed table."""
    with _temp_external_table(spark) as table_name:
        table_clauses = f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION {string_literal(location)}"
        spark.sql(f"CREATE TABLE {table_name} ({schema}) USING parquet {table_clauses}")
        return spark.table(table_name)


@contextlib.contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table leaves its data intact."""
    table_name = f"lumenfold_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
