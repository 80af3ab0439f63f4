"""Tests that inspect executed Spark plans to count how often image content is shuffled and decoded."""

import contextlib
import re

import pytest

from lumenfold.jobs import catalog, scoring
from lumenfold.operators import distribution
from lumenfold.operators.dataset import filter_classes
from lumenfold.operators.inference import attach_images
from lumenfold.schemas import CLASS_IMAGES_SCHEMA
from lumenfold.sources.folders import load_image_table
from lumenfold.sources.tables import read_table, stream_parquet
from lumenfold.streaming.classifier import classify_images
from tests.support.rows import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture(scope="module")
def image_files(spark, small, tmp_path_factory):
    """Write the class images as one Parquet file per core to simulate a large table."""
    location = str(tmp_path_factory.mktemp("table") / "images")
    read_table(spark, small, "class_images").repartition(
        spark.sparkContext.defaultParallelism
    ).write.parquet(location)
    return location


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory):
    """Ingest the class images into an image store twice, with some files changing between the loads."""
    location = str(tmp_path_factory.mktemp("store"))
    for content_expr in ("if(file_name < 'im2', X'00', content) AS content", "content"):
        columns = (
            "file_name AS path",
            "TIMESTAMP_NTZ '2025-01-01' AS modified_at",
            content_expr,
        )
        catalog.ingest_image_store(
            spark,
            read_table(spark, small, "class_images").selectExpr(*columns),
            location,
        )
    return location


@contextlib.contextmanager
def expecting(spark, shuffles, decodings=None):
    def get_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_execution_id = get_executions().last().executionId()
    yield
    reversed_executions = get_executions().reverseIterator()
    plans = []
    while (
        execution := reversed_executions.next()
    ).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription())
    # AQE lists each exchange in both the initial and final plan, so deduplicate by input columns and partition keys.
    exchange_pattern = (
        r"\) Exchange\nInput \[\d+\]: (\[.*\bcontent#.*)\nArguments: (.*?), \[plan_id"
    )
    assert (
        sum(len(set(re.findall(exchange_pattern, plan))) for plan in plans) == shuffles
    )
    assert decodings in (None, sum("lumenfold_decode_rgb" in plan for plan in plans))


def test_scoring_does_not_shuffle_content(spark, small, image_files, tmp_path):
    labels_df = read_table(spark, small, "photo_labels")
    models_df = read_table(spark, small, "saved_models")
    with expecting(spark, shuffles=0, decodings=1):
        scoring.evaluate_saved_model(
            spark, labels_df, spark.read.parquet(image_files), models_df, str(tmp_path)
        ).collect()
    with expecting(spark, shuffles=0):
        classify_images(
            stream_parquet(spark, image_files, CLASS_IMAGES_SCHEMA),
            models_df,
            str(tmp_path),
        ).catch_up()


def test_attach_images_shuffles_content_once(spark, small, image_files):
    labelled_df = filter_classes(read_table(spark, small, "photo_labels"))
    with expecting(spark, shuffles=1, decodings=1):
        joined_df = attach_images(labelled_df, spark.read.parquet(image_files))
        joined_df.collect()
    assert not re.search(r"\) Sort.*\nInput .*\bcontent#", get_query_plan(joined_df))


def test_attach_images_with_broadcast_labels_does_not_shuffle_content(
    spark, small, image_files
):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    labelled_df = filter_classes(read_table(spark, small, "photo_labels"))
    with expecting(spark, shuffles=0, decodings=1):
        attach_images(labelled_df, spark.read.parquet(image_files)).collect()


@pytest.mark.parametrize("n_partitions", [2, 11])
def test_attach_images_from_store_does_not_shuffle_content_for_any_partition_count(
    spark, small, store, image_files, n_partitions
):
    labelled_df = filter_classes(read_table(spark, small, "photo_labels"))
    expected = attach_images(
        labelled_df, spark.read.parquet(image_files).filter("content IS NOT NULL")
    ).collect()
    original_n_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", n_partitions)
    try:
        with expecting(spark, shuffles=0, decodings=1):
            assert_same_rows(
                attach_images(labelled_df, load_image_table(spark, store)).collect(),
                expected,
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_n_partitions)


def test_join_files_prepares_each_file_once_and_spreads_hot_key_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(distribution, "ROWS_PER_FILE", 100)
    skewed_df = spark.range(3_000).selectExpr(
        "id", "if(id < 2000, nullif(id % 50, 7), 0) AS name"
    )
    files_df = spark.range(40).selectExpr("id AS name")

    def prepare(df):
        return df.selectExpr(
            "*",
            "monotonically_increasing_id() AS preparation",
            "spark_partition_id() AS task",
        )

    joined_rows = distribution.join_files(
        skewed_df, files_df, "name", ["id"], prepare
    ).collect()
    assert_same_rows(
        [(row.id, row.name) for row in joined_rows],
        skewed_df.filter("name < 40").collect(),
    )
    assert len({row.preparation for row in joined_rows if row.name}) == 38
    assert len({row.task for row in joined_rows if row.name == 0}) > 4
