"""Directory trees as file tables, listed and read by the executors on any file system the session can access.

Spark's ``binaryFile`` source holds the entire listing in one process, and silently skips empty files and names
that start with ``_`` or ``.``. Cameras do write names such as ``_DSC0001.jpg``, so this source does neither.
"""

import functools
import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from lumenfold import jvm
from lumenfold.sources.image_store import ImageStore
from lumenfold.sources.storage import Folder, checkpoint

FileSource = str | DataFrame
"""The path of a directory tree or an image store, or a DataFrame of its files."""

ROOT_COLUMN = "root_uri"
FILE_LISTING_SCHEMA = "path string, modified_at timestamp_ntz, listed_bytes bigint"

FOLDERS_PER_TASK = 2_000
FILES_PER_TASK = 2_000


def load_file_table(spark: SparkSession, source: FileSource) -> DataFrame:
    """Load the files of a directory tree or an image store. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    store = ImageStore(spark, source)
    return store.read() if store.exists() else read_folder(spark, source)


def load_image_table(spark: SparkSession, source: FileSource) -> DataFrame:
    """Load classifier images keyed by ``file_name``, the relative path. A DataFrame is returned unchanged.

    Files from a directory have ``root_uri`` instead of ``content``, so that joins and shuffles move only paths.
    Call ``with_content`` as late as possible to read the bytes.
    """
    if isinstance(source, DataFrame):
        return source
    files = load_file_table(spark, source)
    return files.selectExpr(
        "path AS file_name", ROOT_COLUMN if ROOT_COLUMN in files.columns else "content"
    )


def get_content_source_column(images: DataFrame) -> str:
    """Return the name of the column that holds the image content, or the root URI to read it from."""
    return "content" if "content" in images.columns else ROOT_COLUMN


def with_content(images: DataFrame) -> DataFrame:
    """Add the ``content`` column to an image table if it is missing."""
    if get_content_source_column(images) == "content":
        return images
    return images.withColumn(
        "content", read_file_content(images.sparkSession, "file_name")
    ).drop(ROOT_COLUMN)


def read_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read files recursively as relative ``path``, ``modified_at`` (UTC), ``listed_bytes``, ``root_uri``, ``content``.

    Content is null for unreadable files. It is read lazily: only if a downstream step uses it, and only for rows
    that pass filters on the other columns. If ``location`` is a file, only that file is returned.
    """
    folder = Folder(spark, location)
    if not folder.exists():
        raise FileNotFoundError(f"{location} does not exist")
    root = folder.uri()
    if folder.is_file():
        root, name = re.fullmatch("(.*/)(.*)", root).groups()
        entry = unquote(name), folder.modified_at(), folder.size_of(".")
        listing = spark.createDataFrame([entry], FILE_LISTING_SCHEMA)
        n_files = 1
    else:
        listing, n_files = _list_tree(spark, root)
    n_tasks = max(spark.sparkContext.defaultParallelism, n_files // FILES_PER_TASK)
    files = listing.repartition(n_tasks, "path").withColumn(ROOT_COLUMN, lit(root))
    return files.withColumn("content", read_file_content(spark))


def read_file_content(spark: SparkSession, path: str = "path") -> Column:
    """Read the file at each row's ``root_uri`` and path. The result is null if it is missing, denied or over 2 GB."""
    return _read_file_part(spark, "Content", path)


def read_file_header(spark: SparkSession, path: str = "path") -> Column:
    """Like ``read_file_content``, but omit the pixel data, almost none of which is fetched."""
    return _read_file_part(spark, "Header", path)


def read_file_range(spark: SparkSession, path: str, start: str, end: str) -> Column:
    """Like ``read_file_content``, but read only the byte range ``[start, end)``, which must exist in full."""
    return _read_file_part(spark, "Range", path, start, end)


def read_file_lines(spark: SparkSession, path: str, start: str, end: str) -> Column:
    """Like ``read_file_content``, but read only the complete lines that begin in the byte range ``[start, end)``."""
    return _read_file_part(spark, "Lines", path, start, end)


def write_files(chunks: DataFrame, location: str) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes each file atomically to a directory and yields its ``path``.

    ``chunks`` has the columns ``path, content``. The chunks of a file must be consecutive rows in one partition.
    """
    spark = chunks.sparkSession
    write_requests = chunks.select(
        lit(Folder(spark, location).uri()), "path", "content"
    )
    return jvm.map_partitions(
        write_requests, _create_file_accessor(spark, "Writer"), "path string"
    )


def _read_file_part(spark: SparkSession, part: str, *arguments: str) -> Column:
    read_udf = jvm.wrap_java_udf(
        spark, _create_file_accessor(spark, part), f"read_{part.lower()}", "binary"
    )
    return read_udf(struct(ROOT_COLUMN, *arguments))


def _list_tree(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """List files in rounds: each task traverses a limited number of directories and defers the rest to the next."""
    # Spark has no size estimate for this DataFrame or any derived from it, so it never treats a listing as small.
    pending = spark.createDataFrame([("",)], "path string")
    n_pending = 1
    walker = _create_file_accessor(spark, "Walk")
    listings = []
    n_files = 0
    while n_pending:
        n_tasks = min(n_pending, 4 * spark.sparkContext.defaultParallelism)
        folder_limit = lit(FOLDERS_PER_TASK * n_tasks // n_pending).cast("long")
        requests = pending.repartition(n_tasks, "path").select(
            lit(root), "path", folder_limit
        )
        entries = checkpoint(
            jvm.flat_map(requests, walker, f"{FILE_LISTING_SCHEMA}, is_folder boolean")
        )
        n_pending, n_found = entries.selectExpr(
            "count_if(is_folder)", "count_if(NOT is_folder)"
        ).first()
        pending = entries.filter("is_folder").select("path")
        listings.append(entries.filter("NOT is_folder").drop("is_folder"))
        n_files += n_found
    return functools.reduce(DataFrame.union, listings), n_files


def _create_file_accessor(spark: SparkSession, kind: str) -> JavaObject:
    """Create a Java helper that opens files with the session's current mounts and credentials."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    serializable_conf = getattr(
        spark._jvm, "org.apache.spark.util.SerializableConfiguration"
    )(hadoop_conf)
    helper = jvm.create_helper(spark, f"FileAccess${kind}")
    helper.setSettings(spark._jsc.broadcast(serializable_conf))
    return helper
