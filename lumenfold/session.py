"""SparkSession defaults, shipping this package to executors, and running actions concurrently."""

import contextlib
import functools
import gc
import importlib
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import SparkContext, SparkFiles, TaskContext, inheritable_thread_target
from pyspark.sql import SparkSession

PACKAGE_DIR = Path(__file__).parent

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Under the plain C locale, the JVM cannot open mounted files with non-ASCII names.
    "spark.executorEnv.LC_CTYPE": "C.UTF-8",
    # Recording the Python call site costs about a dozen JVM calls per Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The default of 4096 rows would use gigabytes of memory per task when each row holds a photo.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with this library's defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("lumenfold").config(
        map={**STARTUP_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in RUNTIME_DEFAULTS.items():
        set_default_conf(spark, key, value)
    return spark


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime config value unless the user has already set it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Send images to Python in small Arrow batches. At the default 64 MB, each batch would need a new allocation."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


@contextlib.contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Eagerly delete the shuffle files of queries built and run in this block, unless the user has set the config."""
    if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers without installing it on the cluster."""
    _ship_once(spark.sparkContext)


@functools.cache
def _ship_once(context: SparkContext) -> None:
    # If the package was imported from an archive, it has already been distributed through --py-files.
    if PACKAGE_DIR.is_dir():
        modules = {
            module.relative_to(PACKAGE_DIR.parent).as_posix(): module.read_bytes()
            for module in PACKAGE_DIR.rglob("*.py")
        }
        context.addPyFile(str(write_code_archive(modules, ".zip")))


def write_code_archive(members: Mapping[str, bytes], suffix: str) -> Path:
    """Write an archive under the SparkFiles root directory. Once it is added, Spark serves it to every new executor."""
    archive_path = Path(
        SparkFiles.getRootDirectory(),
        "lumenfold-code",
        f"lumenfold-{uuid.uuid4().hex}{suffix}",
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "x") as zip_file:
        for name, code in members.items():
            zip_file.writestr(name, code)
    return archive_path


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently under the caller's job group and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _freeze_worker_gc() -> None:
    """Exclude library objects from the GC pass a worker runs after every task. Scanning them takes about 100 ms."""
    for library in ("pandas", "pyarrow.compute"):
        importlib.import_module(library)
    gc.freeze()


if TaskContext.get() is not None:
    _freeze_worker_gc()
