"""A directory tree stored as one table, compacting millions of small files into a few large ones.

The table is bucketed by path, so labels and other tables of any size can be joined to it without shuffling any
image content.

    files/00000001/ ...     the new or changed files written by each load
    retired/00000002/ ...   tombstones for stored copies that are changed or deleted as of this load
    manifest/               the per-file result of each load
    _loads/00000001.json    the commit record of a load; written last, so readers only see verified files
"""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lumenfold import schemas
from lumenfold.operators.distribution import join_without_content_shuffle
from lumenfold.sources.buckets import read_bucketed_table, write_buckets
from lumenfold.sources.storage import Folder, checkpoint
from lumenfold.sources.versions import publish

LOADS_DIR = "_loads"
STORED_FILES_SCHEMA = f"{schemas.PHOTO_FILES_SCHEMA}, load_no int"
MANIFEST_SCHEMA = "path string, status string, modified_at timestamp_ntz, n_bytes bigint, content_md5 string, load_no int"
FINGERPRINT_EXPRS = (
    "modified_at",
    "bigint(length(content)) AS n_bytes",
    "md5(content) AS content_md5",
)

BYTES_PER_BUCKET = 512 << 20
MAX_BUCKETS = 100_000
# Rebucket a store once it needs this many times its current bucket count.
REBUCKET_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class StoreSnapshot:
    """The state of a store after a load: the loads that contribute its files, and its manifest version."""

    number: int
    n_buckets: int
    parts: list[int]
    has_retired: bool
    manifest: str | None = None


class ImageStore:
    """An append-only store that supports one load at a time and concurrent reads. Nothing is overwritten or deleted."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def exists(self) -> bool:
        """Return whether a load has ever been started at this location."""
        folder = Folder(self.spark, self.location)
        return folder.exists() and not folder.is_file() and folder.exists(LOADS_DIR)

    def read(self) -> DataFrame:
        """Return ``path, modified_at, content`` for every file in the latest committed snapshot."""
        return self._files(self._required()).drop("load_no")

    def manifest(self) -> DataFrame:
        """Return the latest committed manifest: each file's ``status``, fingerprint and the load that stored it."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.location}/manifest/{self._required().manifest}"
        )

    def load(self, files: DataFrame, content: Column | None = None) -> DataFrame:
        """Sync the store to contain exactly the readable files in ``files``, and return the manifest.

        Only files that are new, or whose modification time or content changed, are written. All files are then read
        back and verified against the source. A mismatch raises an error and leaves the current snapshot unchanged.

        If ``files`` is only a listing, pass the expression that reads each file as ``content``. Each file is then read
        by the task that writes its bucket, and is never shuffled.
        """
        content = col("content") if content is None else content
        fingerprints = checkpoint(
            files.withColumn("content", content).selectExpr("path", *FINGERPRINT_EXPRS)
        )
        snapshot = self._write(files, content, fingerprints)
        stored = self._files(snapshot).selectExpr("path", *FINGERPRINT_EXPRS, "load_no")
        expected = fingerprints.selectExpr("path", "struct(* EXCEPT (path)) AS source")
        comparison = checkpoint(expected.join(stored, "path", "full"))
        _verify_stored_files(comparison, fingerprints.count())
        manifest = comparison.selectExpr(
            "path",
            "if(content_md5 IS NULL, 'unreadable', 'stored') AS status",
            "coalesce(modified_at, source.modified_at) AS modified_at",
            "* EXCEPT (path, source, modified_at)",
        )
        version = publish(manifest, f"{self.location}/manifest").rpartition("/")[2]
        commit_record = json.dumps(asdict(snapshot) | {"manifest": version})
        self._folder(LOADS_DIR).add_file(
            f"{snapshot.number:08d}.json", commit_record.encode()
        )
        return self.manifest()

    def _write(
        self, files: DataFrame, content: Column, fingerprints: DataFrame
    ) -> StoreSnapshot:
        previous = self._latest()
        n_bytes = fingerprints.selectExpr("sum(n_bytes)").first()[0] or 0
        n_buckets = min(max(math.ceil(n_bytes / BYTES_PER_BUCKET), 1), MAX_BUCKETS)
        if previous and n_buckets < REBUCKET_GROWTH_FACTOR * previous.n_buckets:
            n_buckets = previous.n_buckets
            existing = self.manifest()
        else:
            n_buckets = max(n_buckets, self.spark.sparkContext.defaultParallelism)
            existing = fingerprints.selectExpr("*", "int(NULL) AS load_no").filter(
                "false"
            )

        # Reserve the load number before writing, so that the number of an aborted load is never reused.
        number = 1 + len(self._folder(LOADS_DIR).names("*.begun"))
        self._folder(LOADS_DIR).add_file(f"{number:08d}.begun", b"")
        assignments = fingerprints.filter("content_md5 IS NOT NULL").join(
            existing, fingerprints.columns, "left"
        )
        assignments = checkpoint(
            assignments.selectExpr("path", f"coalesce(load_no, {number}) AS load_no")
        )
        to_write = join_without_content_shuffle(
            files, assignments.filter(f"load_no = {number}"), "path"
        ).repartition(n_buckets, "path")
        to_write = to_write.select(
            "path", "modified_at", content.alias("content"), "load_no"
        )
        write_buckets(to_write, self._part("files", number), "path", n_buckets)

        parts = sorted(
            {
                number,
                *(
                    row.load_no
                    for row in assignments.select("load_no").distinct().collect()
                ),
            }
        )
        stored = self._files(StoreSnapshot(number, n_buckets, parts, False)).select(
            "path", "load_no"
        )
        retired = stored.join(assignments, ["path", "load_no"], "left_anti")
        has_retired = len(parts) > 1 and not retired.isEmpty()
        if has_retired:
            retired.write.parquet(self._part("retired", number))
        return StoreSnapshot(number, n_buckets, parts, has_retired)

    def _files(self, snapshot: StoreSnapshot) -> DataFrame:
        parts = ",".join(f"{number:08d}" for number in snapshot.parts)
        stored = read_bucketed_table(
            self.spark,
            f"{self.location}/files/{{{parts}}}",
            STORED_FILES_SCHEMA,
            "path",
            snapshot.n_buckets,
        )
        if not snapshot.has_retired:
            return stored
        retired = self.spark.read.schema("path string, load_no int").parquet(
            self._part("retired", snapshot.number)
        )
        # Keep path as the only equi-join key, so that the join uses the existing bucketing.
        is_retired = expr("path = old_path AND load_no <= old_load_no")
        return stored.join(
            retired.toDF("old_path", "old_load_no").hint("shuffle_hash"),
            is_retired,
            "left_anti",
        )

    def _latest(self) -> StoreSnapshot | None:
        loads_dir = self._folder(LOADS_DIR)
        commit_files = loads_dir.names("[0-9]*.json")
        return (
            StoreSnapshot(**json.loads(loads_dir.read(commit_files[-1])))
            if commit_files
            else None
        )

    def _required(self) -> StoreSnapshot:
        if (snapshot := self._latest()) is None:
            raise FileNotFoundError(
                f"{self.location} holds no completely loaded image store"
            )
        return snapshot

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    def _part(self, kind: str, number: int) -> str:
        return f"{self.location}/{kind}/{number:08d}"


def _verify_stored_files(comparison: DataFrame, n_files: int) -> None:
    """Raise unless every readable file is stored exactly once and unmodified, and no other file is stored."""
    is_unreadable = (
        "source IS NOT NULL AND source.content_md5 IS NULL AND load_no IS NULL"
    )
    is_mismatch = (
        f"NOT (source <=> struct(modified_at, n_bytes, content_md5) OR {is_unreadable})"
    )
    stats = comparison.selectExpr(
        "count(*)",
        f"count_if({is_mismatch})",
        f"min(path) FILTER (WHERE {is_mismatch})",
    )
    n_rows, n_mismatches, first_mismatch = stats.first()
    if n_mismatches:
        raise OSError(
            f"{n_mismatches} stored files differ from their source, such as {first_mismatch}; the load is discarded"
        )
    if n_rows != n_files:
        raise ValueError(
            "some paths occur more than once among the files; the load is discarded"
        )
