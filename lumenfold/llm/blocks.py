"""Stores blocks of rows as Parquet files that tasks read directly.

Comparing blocks pairwise through a shuffle would replicate each block for every pair it belongs to. Instead, each
block is written once and only the file names are paired.
"""

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from lumenfold.llm.staging import ScratchSpace, write_table
from lumenfold.llm.text import prepare_workers
from lumenfold.sources.folders import ROOT_COLUMN, read_file_content
from lumenfold.sources.storage import Folder


def write_blocks(
    df: DataFrame, scratch: ScratchSpace, block_rows: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Write each partition as one file, or as files of at most ``block_rows`` rows.

    Returns the stored rows, and the ``part, root_uri, path`` of each file, where ``part`` is its partition id.
    """
    location = scratch.new_location()
    stored_df = write_table(
        df.withColumn("part", spark_partition_id()),
        location,
        maxRecordsPerFile=block_rows,
    )
    files_df = stored_df.selectExpr("part", "_metadata.file_name AS path").distinct()
    return stored_df.drop("part"), files_df.withColumn(
        ROOT_COLUMN, lit(Folder(df.sparkSession, location).uri())
    )


def load_block_contents(files_df: DataFrame, **path_columns: str) -> DataFrame:
    """Replace each given path column with the file contents, for use with ``open_block``. Preserves row order."""
    prepare_workers(files_df)
    contents = {
        name: read_file_content(files_df.sparkSession, column)
        for name, column in path_columns.items()
    }
    return files_df.withColumns(contents).drop(ROOT_COLUMN, *path_columns.values())


def open_block(content: pa.BinaryScalar) -> pa.Table:
    if not content.is_valid:
        raise FileNotFoundError("a stored block has vanished from the shared folder")
    return pyarrow.parquet.ParquetFile(pa.BufferReader(content.as_buffer())).read(
        use_threads=False
    )
