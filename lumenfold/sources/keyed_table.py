"""A persisted table with one row per key, maintained by upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lumenfold.operators.ranking import latest_per_key
from lumenfold.sources.partitions import (
    get_partition_keys,
    publish_partitioned,
    read_partitioned,
)
from lumenfold.sources.storage import Folder
from lumenfold.sources.versions import CHANGES_SUFFIX, iter_complete_versions, publish

MAX_CHANGE_SETS = 256


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a full Parquet base version plus the change sets written since.

    An upsert writes only its own rows. The table is compacted once the change sets reach the size of the base or
    number ``MAX_CHANGE_SETS``, so a small batch does not require a full scan of a large table. Upserts are idempotent.

    For each key, the row with the highest ``version_column`` is kept, or the last one written if that is not set.
    Compaction preserves the table's partitioning.
    """

    location: str
    schema: str | StructType
    keys: Sequence[str]
    version_column: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._merged(spark, self._live_versions(Folder(spark, self.location)))

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows``, which must not contain duplicate keys."""
        spark = rows.sparkSession
        folder = Folder(spark, self.location)
        is_first_write = not self._live_versions(folder)
        publish(rows, self.location, suffix="" if is_first_write else CHANGES_SUFFIX)
        if not is_first_write:
            *change_sets, base_version = live_versions = self._live_versions(folder)
            if len(change_sets) >= MAX_CHANGE_SETS or sum(
                map(folder.size_of, change_sets)
            ) >= folder.size_of(base_version):
                partition_keys = get_partition_keys(
                    spark, f"{self.location}/{base_version}"
                )
                publish_partitioned(
                    self._merged(spark, live_versions), self.location, partition_keys
                )

    def _merged(self, spark: SparkSession, versions: list[str]) -> DataFrame:
        paths = [f"{self.location}/{name}" for name in versions]
        if not paths:
            return spark.createDataFrame([], self.schema)
        base = read_partitioned(spark, paths.pop(), self.schema)
        if not paths:
            return base
        # Version directories sort in write order, so the file path can serve as the row version.
        changes = spark.read.schema(self.schema).parquet(*paths)
        changes = changes.selectExpr(
            "*", f"{self.version_column or '_metadata.file_path'} AS _version"
        )
        versioned = changes.union(base.selectExpr("*", self.version_column or "''"))
        return latest_per_key(versioned, self.keys, "_version").drop("_version")

    @staticmethod
    def _live_versions(folder: Folder) -> list[str]:
        """Return the latest base version and the change sets written after it, newest first."""
        versions = []
        for name in iter_complete_versions(folder):
            versions.append(name)
            if not name.endswith(CHANGES_SUFFIX):
                break
        return versions
