"""Tests that compare the skew-resistant operators used by the queries with their standard equivalents."""

import random
import statistics
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lumenfold.operators import distribution, rows
from lumenfold.operators.ranking import top_k_per_group, with_running_aggregate
from lumenfold.operators.statistics import histogram, mark_middle_values
from lumenfold.session import use_small_arrow_batches
from lumenfold.sources import storage
from tests.support.rows import assert_same_rows, get_query_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("salted_keys", [1, 10_000])
def test_salted_join_matches_unsalted_join(
    spark, skewed, monkeypatch, how, salted_keys
):
    monkeypatch.setattr(distribution, "MAX_SALTED_KEYS", salted_keys)
    lookup_df = spark.range(2_000).selectExpr(
        "nullif(id div 2, 0) AS key", "id AS value"
    )
    joined_df = distribution.salted_join(skewed, lookup_df, "key", ["id"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_hot_keys_are_spread_across_partitions(spark, skewed, no_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = distribution.lookup_join(
            skewed, spark.range(100).toDF("key"), "key", ["id"], "left"
        )
        key_partition_counts = Counter(
            joined_df.select("key", spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(key_partition_counts.values()) < 5_000


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', n)",
        "array_repeat(0L, n >> 3)",
        "struct(binary(repeat('x', n)))",
        "map(1, repeat('x', n))",
    ],
)
@pytest.mark.parametrize(("n_bytes", "salted"), [(16, False), (16_000, True)])
def test_broadcast_decision_uses_row_size_not_file_size(
    spark, skewed, tmp_path, value, n_bytes, salted
):
    path = tmp_path / "table"
    sizes_df = spark.range(1_000, numPartitions=1).selectExpr(
        "id AS key", f"{n_bytes} AS n"
    )
    sizes_df.selectExpr("key", f"{value} AS value").write.parquet(str(path))
    assert sum(file.stat().st_size for file in path.iterdir()) < 1 << 20
    joined_df = distribution.lookup_join(
        skewed, spark.read.parquet(str(path)), "key", ["id"]
    )
    assert ("SortMergeJoin" in get_query_plan(joined_df)) == salted


def test_prefilter_files_applies_only_when_content_is_not_shuffled(spark, request):
    files_df = spark.range(100).selectExpr("string(id) AS name", "X'00' AS content")
    keys_df = spark.range(500).selectExpr("string(id % 5 * 30) AS name")
    filtered_df = distribution.prefilter_files(files_df, keys_df, "name")
    assert "BroadcastHashJoin" in get_query_plan(filtered_df)
    assert sorted(row.name for row in filtered_df.collect()) == ["0", "30", "60", "90"]
    request.getfixturevalue("no_broadcast")
    assert distribution.prefilter_files(files_df, keys_df, "name") is files_df
    assert (
        distribution.prefilter_files(files_df.drop("content"), keys_df, "name").count()
        == 4
    )


@pytest.mark.parametrize(("aggregate", "at_start"), [("sum", "0"), ("max", "NULL")])
def test_running_aggregate_matches_window_function(spark, aggregate, at_start):
    df = spark.range(-500, 500).selectExpr(
        "id", "id * id % 3 AS part", "nullif(pmod(hash(id), 90), 5) AS value"
    )
    running_df = with_running_aggregate(
        df, aggregate, "value", groups=["part"], order="id", block="shiftright(id, 5)"
    )
    preceding_window = (
        "PARTITION BY part ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected_df = df.selectExpr(
        "id",
        f"coalesce({aggregate}(value) OVER ({preceding_window}), {at_start})",
        f"{aggregate}(value) OVER (PARTITION BY part)",
    )
    assert_same_rows(
        running_df.select("id", "before", "overall").collect(), expected_df.collect()
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_query_plan(top_k_per_group(skewed, 5, ["key"], "id DESC"))


def test_medians_are_exact(spark):
    rng = random.Random(1)
    pools = [
        [0.0],
        [1.0, 2.0],
        [-1e300, -3.0, 0.0, 1e-9, 4.0, 4.0001, 1e300],
        [1000 + n / 1000 for n in range(99)],
    ]
    groups = {group: rng.choices(pools[group % 4], k=1 + group) for group in range(60)}
    pairs = [(group, value) for group in groups for value in groups[group]]
    values_df = spark.createDataFrame(pairs, "part int, value double")
    marked_df = mark_middle_values(values_df.groupBy("part", "value").count(), ["part"])
    medians_df = marked_df.filter("is_middle").groupBy("part").avg("value")
    assert_same_rows(
        medians_df.collect(),
        [(group, statistics.median(values)) for group, values in groups.items()],
    )


@pytest.mark.parametrize(
    "values", [[], [5.0, 5.0], [n / 10 for n in range(5, 26)], [-3.0, 0.0, 0.0, 1e12]]
)
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    counts, edges = (array.tolist() for array in np.histogram(values, 20))
    expected = [
        (20, index, edges[index], edges[index + 1], n) for index, n in enumerate(counts)
    ]
    assert_same_rows(histogram(df, col("x")).collect(), expected, tolerance=0)


def test_map_rows_preserves_row_alignment_across_output_batches(spark):
    blob_bytes = rows.OUTPUT_BATCH_BYTES // 3
    mapped_df = rows.map_rows(
        spark.range(10, numPartitions=1),
        lambda row: {"blob": bytes(blob_bytes + row["id"])},
        inputs=["id"],
        outputs="blob binary, unset int",
        keep=["id"],
    )
    assert (
        mapped_df.selectExpr(f"length(blob) - {blob_bytes} - id", "unset").collect()
        == [(0, None)] * 10
    )


def test_work_dir_uses_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(storage.SHARED_DIR_KEY, str(tmp_path))
    first = storage.new_work_dir(session, "job")
    second = storage.new_work_dir(session, "job")
    assert first != second and first.startswith(f"{tmp_path}/job-")


def test_defaults_do_not_override_user_config(spark):
    session = spark.newSession()
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    use_small_arrow_batches(session)
    assert session.conf.get(key) == "4m"
    session.conf.set(key, "9m")
    use_small_arrow_batches(session)
    assert session.conf.get(key) == "9m"


def test_shared_dir_has_no_local_fallback_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(cluster_session)
