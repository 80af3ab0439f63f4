"""Versioned outputs that are replaced without deleting existing data.

Each write goes to a new subdirectory ``v00000001``, ``v00000002``, ... of the output directory, and readers use the
latest one with a ``_SUCCESS`` marker. As a result, an interrupted job leaves the previous version readable, a job can
read the table it replaces, and a mistyped output path causes no data loss.
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lumenfold.session import run_concurrently
from lumenfold.sources.storage import Folder

VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})(-changes)?")
CHANGES_SUFFIX = "-changes"

MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def publish(
    frame: DataFrame,
    location: str,
    file_format: str = "parquet",
    *,
    suffix: str = "",
    **options,
) -> str:
    """Write the next version of an output and return its path."""
    version_numbers = [
        int(VERSION_NAME_PATTERN.fullmatch(name)[1])
        for name in _list_version_names(Folder(frame.sparkSession, location))
    ]
    path = f"{location}/v{max(version_numbers, default=0) + 1:08d}{suffix}"
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.save(path, format=file_format, mode="errorifexists", **options)
    return path


def publish_and_reload(frame: DataFrame, location: str) -> DataFrame:
    """Write the next version as Parquet and read it back."""
    return frame.sparkSession.read.schema(frame.schema).parquet(
        publish(frame, location)
    )


def publish_json(frame: DataFrame, location: str) -> DataFrame:
    """Write the next version as JSON Lines and read it back with the same schema."""
    path = publish(
        frame, location, "json", ignoreNullFields=False, **MICROSECOND_TIMESTAMP_OPTIONS
    )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .options(mode="FAILFAST", **MICROSECOND_TIMESTAMP_OPTIONS)
        .json(path)
    )


def publish_reports(output: str, **reports: DataFrame) -> list[DataFrame]:
    """Publish several small reports as JSON concurrently, each in a subdirectory named after it."""
    spark = next(iter(reports.values())).sparkSession
    return run_concurrently(
        spark,
        *(
            partial(publish_json, report, f"{output}/{name}")
            for name, report in reports.items()
        ),
    )


def iter_complete_versions(folder: Folder) -> Iterator[str]:
    """The names of the completely written versions, newest first."""
    return (
        name
        for name in reversed(_list_version_names(folder))
        if folder.exists(f"{name}/_SUCCESS")
    )


def has_version(spark: SparkSession, location: str) -> bool:
    return next(iter_complete_versions(Folder(spark, location)), None) is not None


def resolve_current_path(spark: SparkSession, location: str) -> str:
    """Return the path of an output's latest complete version, or ``location`` itself if it is unversioned."""
    folder = Folder(spark, location)
    if not _list_version_names(folder):
        return location
    latest_version = next(iter_complete_versions(folder), None)
    if latest_version is None:
        raise FileNotFoundError(f"{location} holds no completely written version")
    if latest_version.endswith(CHANGES_SUFFIX):
        raise ValueError(
            f"{location} is kept up to date by upserts; read it as a KeyedTable"
        )
    return f"{location}/{latest_version}"


def _list_version_names(folder: Folder) -> list[str]:
    return [
        name for name in folder.names("v[0-9]*") if VERSION_NAME_PATTERN.fullmatch(name)
    ]
