"""Append and upsert sinks for writing a stream to a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lumenfold.operators.ranking import latest_per_key
from lumenfold.session import set_default_conf
from lumenfold.sources.keyed_table import KeyedTable

# State that tracks every row seen outgrows the heap, so store it in RocksDB and checkpoint only the changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that is ready to start. ``read`` returns the rows written so far."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def build_append_job(df: DataFrame, output_path: str) -> StreamJob:
    """Build a job that appends to a Parquet table. The file sink's commit log hides files from incomplete batches."""
    table_path = f"{output_path}/table"
    writer = df.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=f"{output_path}/progress"
    )
    return StreamJob(
        writer, lambda: df.sparkSession.read.schema(df.schema).parquet(table_path)
    )


def build_upsert_job(
    df: DataFrame,
    output_path: str,
    keys: Sequence[str],
    version_column: str | None = None,
) -> StreamJob:
    """Build a job that upserts one row per key: the one with the highest ``version_column``, or the latest aggregate.

    The upsert is idempotent, so replaying a micro-batch after a restart leaves the table unchanged.
    """
    for key, value in STATE_STORE_CONF.items():
        set_default_conf(df.sparkSession, key, value)
    table = KeyedTable(f"{output_path}/table", df.schema, keys, version_column)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            latest_per_key(batch_df, keys, version_column)
            if version_column
            else batch_df
        )

    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_path}/progress"
    )
    return StreamJob(
        writer.foreachBatch(upsert_batch), lambda: table.read(df.sparkSession)
    )
