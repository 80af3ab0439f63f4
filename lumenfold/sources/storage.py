"""Small-file I/O on the session's file systems, and scratch space in the cluster's shared directory."""

import contextlib
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_KEY = "spark.checkpoint.dir"
WORKSPACE_PROPERTY = "lumenfold.workspace"


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._hadoop("fs.Path")
        self._path = self._new_path(location)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        return self._file_system.exists(self._new_path(self._path, name))

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def modified_at(self) -> datetime:
        """Return the last modification time in UTC."""
        milliseconds = self._file_system.getFileStatus(self._path).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=milliseconds)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of direct children matching a glob, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = self._hadoop("fs.GlobFilter")(pattern)
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path, glob_filter)
        )

    def size_of(self, name: str) -> int:
        """Return the size of a file or subdirectory in bytes."""
        return self._file_system.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def read(self, name: str) -> bytes:
        stream = self._file_system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add_file(self, name: str, data: bytes) -> None:
        """Create a file atomically by writing to a temporary name that Spark's readers skip, then renaming it."""
        if self.exists(name):
            raise FileExistsError(f"{self._path}/{name} exists already")
        temp_path = self._new_path(self._path, f"_pending-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(data)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"could not create {self._path}/{name}")

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {SHARED_DIR_KEY} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lumenfold-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, under the current ``workspace`` if there is one."""
    parent = spark.sparkContext.getLocalProperty(WORKSPACE_PROPERTY) or get_shared_dir(
        spark
    )
    return posixpath.join(parent, f"{purpose}-{uuid.uuid4().hex}")


@contextlib.contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory from ``new_work_dir`` and delete it on exit, even after an error."""
    location = new_work_dir(spark, purpose)
    try:
        yield location
    finally:
        folder = Folder(spark, location)
        folder._file_system.delete(folder._path, True)


@contextlib.contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that operators wrote inside this block.

    Lazy results read from those tables, so write or collect them before leaving the block. Outputs written to your
    own paths are kept. Blocks can be nested. Each is scoped to its own thread and to threads that inherit its Spark
    local properties, so other users of the session keep their tables.
    """
    context = spark.sparkContext
    outer_workspace = context.getLocalProperty(WORKSPACE_PROPERTY)
    with passing_folder(spark, "workspace") as location:
        context.setLocalProperty(WORKSPACE_PROPERTY, location)
        try:
            yield
        finally:
            context.setLocalProperty(WORKSPACE_PROPERTY, outer_workspace)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    context = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return df.checkpoint()
