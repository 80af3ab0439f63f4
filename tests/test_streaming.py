"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import shutil
import time

import numpy as np
import pyarrow.parquet
import pytest

from lumenfold.operators.extraction import extract_metadata
from lumenfold.operators.inference import classify_images
from lumenfold.plans import runs, streams
from lumenfold.sources.catalog import read_catalog
from lumenfold.sources.keyed_table import KeyedTable
from lumenfold.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_parquet,
    table_path,
)
from lumenfold.streaming import catalog, classifier
from tests.support.rows import assert_same_rows, run_duckdb_query

SECONDS_PER_YEAR = 365 * 24 * 3600


def run_with_restarts(spark, job, data_dir, table_name, work_dir):
    """Write a shuffled table as four files with decreasing mtimes, restarting the job for each group of files.

    After each run, delete the last micro-batch's commit log entry from the checkpoint. This simulates a crash just
    before the commit, so the next run replays that micro-batch.
    """
    table = pyarrow.parquet.read_table(table_path(data_dir, table_name))
    parts = np.array_split(np.random.default_rng(0).permutation(len(table)), 4)
    (work_dir / "landing").mkdir()
    for part_ids in ([0, 1], [2], [3]):
        for part_id in part_ids:
            file = work_dir / "landing" / f"{part_id}.parquet"
            pyarrow.parquet.write_table(table.take(parts[part_id]), file)
            os.utime(file, (0, time.time() - part_id * SECONDS_PER_YEAR))
        stream_df = stream_parquet(
            spark,
            str(work_dir / "landing"),
            TABLE_SCHEMAS[table_name],
            bytes_per_core=1,
        )
        rows = job(stream_df, str(work_dir / "output")).catch_up().collect()
        for commit_file in (work_dir / "output" / "progress" / "commits").glob(
            f"*{part_ids[-1]}*"
        ):
            commit_file.unlink()
    return rows


@pytest.mark.parametrize(
    ("job", "name", "statement"),
    [
        pytest.param(
            catalog.upsert_catalog,
            "photo_catalog",
            streams.CURRENT_CATALOG_SQL,
            id="upsert",
        ),
        pytest.param(
            catalog.daily_coverage,
            "photo_catalog",
            streams.DAILY_COVERAGE_SQL,
            id="coverage",
        ),
        pytest.param(
            catalog.geo_cells, "photo_catalog", streams.GEO_CELLS_SQL, id="cells"
        ),
        pytest.param(
            classifier.training_progress,
            "train_batches",
            runs.TRAINING_PROGRESS_SQL,
            id="progress",
        ),
    ],
)
def test_streaming_upserts_match_batch_results(
    spark, odd, tmp_path, job, name, statement
):
    rows = run_with_restarts(spark, job, odd, name, tmp_path)
    assert_same_rows(rows, run_duckdb_query(odd, statement)[1])
    if job is catalog.upsert_catalog:
        assert_same_rows(
            read_catalog(spark, str(tmp_path / "output" / "table")).collect(), rows
        )


def test_ingest_appends_each_image_exactly_once(spark, odd, tmp_path):
    expected = extract_metadata(read_table(spark, odd, "photo_files")).collect()
    assert_same_rows(
        run_with_restarts(spark, catalog.ingest_files, odd, "photo_files", tmp_path),
        expected,
    )
    assert_same_rows(
        read_catalog(spark, str(tmp_path / "output" / "table")).collect(), expected
    )
    assert_same_rows(streams.stream_catalog_ingest(spark, odd).collect(), expected)


@pytest.mark.parametrize(
    "query", [streams.stream_catalog_ingest, streams.stream_classify_images]
)
def test_empty_source_table_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()


@pytest.mark.parametrize(
    ("job", "name"),
    [(catalog.ingest_files, "photo_files"), (catalog.geo_cells, "photo_catalog")],
)
def test_empty_source_directory_returns_no_rows(spark, tmp_path, job, name):
    (tmp_path / "landing").mkdir()
    stream_df = stream_parquet(spark, str(tmp_path / "landing"), TABLE_SCHEMAS[name])
    assert job(stream_df, str(tmp_path / "output")).catch_up().isEmpty()


def test_running_stream_picks_up_new_files(spark, small, tmp_path):
    (tmp_path / "landing").mkdir()
    stream_df = stream_parquet(
        spark, str(tmp_path / "landing"), TABLE_SCHEMAS["photo_catalog"]
    )
    job = catalog.geo_cells(stream_df, str(tmp_path / "output"))
    query = job.start("1 second")
    try:
        shutil.copy(table_path(small, "photo_catalog"), tmp_path / "upload").rename(
            tmp_path / "landing" / "0.parquet"
        )
        # Call twice: the first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.read().collect(), run_duckdb_query(small, streams.GEO_CELLS_SQL)[1]
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(str(tmp_path), "id bigint, value string", ["id"])

    def upsert(n_rows, value):
        table.upsert(
            spark.range(n_rows, numPartitions=1).selectExpr("id", f"'{value}' AS value")
        )
        return max(path.name for path in tmp_path.iterdir())

    assert upsert(5000, "a") == "v00000001"
    assert [upsert(3, "b"), upsert(1, "c")] == [
        "v00000002-changes",
        "v00000003-changes",
    ]
    assert dict(table.read(spark).groupBy("value").count().collect()) == {
        "a": 4997,
        "b": 2,
        "c": 1,
    }
    assert upsert(4999, "d") == "v00000005"
    assert dict(table.read(spark).groupBy("value").count().collect()) == {
        "a": 1,
        "d": 4999,
    }
