"""Staging tables in the cluster's shared storage, where they survive executor loss."""

import contextlib
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from lumenfold.session import eager_shuffle_cleanup
from lumenfold.sources.storage import passing_folder, new_work_dir
from lumenfold.sources.tables import create_small_df

# A row can be several megabytes, so keep row groups small and check their size starting from the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 500,
}

# A row's partition ID and its index within that partition.
ROW_POSITION_EXPRS = (
    "spark_partition_id() AS part",
    f"monotonically_increasing_id() & {(1 << 33) - 1} AS place",
)


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. Its shuffle files are cleaned up immediately."""
    spark = df.sparkSession
    with eager_shuffle_cleanup(spark):
        df.write.options(**PARQUET_OPTIONS, **options).parquet(
            location, partitionBy=list(partition_by) or None
        )
    return spark.read.schema(df.schema).parquet(location)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in a new directory for a lazy result to read. A ``storage.workspace`` cleans it up."""
    return write_table(df, new_work_dir(df.sparkSession, purpose))


class ScratchSpace(contextlib.ExitStack):
    """Context manager that stages temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__()
        self._folder = self.enter_context(passing_folder(spark, purpose))
        self._numbers = itertools.count()

    def new_location(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def stage(self, df: DataFrame) -> DataFrame:
        return write_table(df, self.new_location())


def sort_globally(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort rows in ascending order, both within and across partitions."""
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def with_global_offset(
    staged_df: DataFrame, size_expr: str = "1"
) -> tuple[DataFrame, int]:
    """Convert each staged row's ``place`` within its ``part`` to a global offset. Also return the total size.

    Each row occupies ``size_expr`` positions. Only one value per partition is collected and broadcast.
    """
    partition_sizes = sorted(
        staged_df.groupBy("part").agg(expr(f"max(place + {size_expr})")).collect()
    )
    *starts, total = itertools.accumulate(
        (size for _, size in partition_sizes), initial=0
    )
    rows = [
        (partition_id, start)
        for (partition_id, _), start in zip(partition_sizes, starts)
    ]
    joined_df = staged_df.join(
        broadcast(
            create_small_df(staged_df.sparkSession, rows, "part int, part_start long")
        ),
        "part",
    )
    return (
        joined_df.withColumn("place", expr("part_start + place")).drop(
            "part", "part_start"
        ),
        total,
    )
