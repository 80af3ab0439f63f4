"""Tests for stratified splits, class weights and batch assignment."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from lumenfold import schemas
from lumenfold.functions.draws import seeded_hash
from lumenfold.operators import dataset
from lumenfold.plans import labels as plans
from lumenfold.sources.tables import read_table
from tests.support.rows import (
    assert_same_rows,
    collect_by_key,
    get_query_plan,
    read_table_rows,
)


def allocate_largest_remainder(counts, split_size):
    quotas = {
        label: Fraction(n * split_size, counts.total()) for label, n in counts.items()
    }
    allocations = Counter({label: int(quota) for label, quota in quotas.items()})
    return allocations + Counter(
        sorted(quotas, key=lambda label: (-(quotas[label] % 1), label))[
            : split_size - allocations.total()
        ]
    )


def assert_stratified(rows):
    counts = Counter(row.label for row in rows)
    train_counts = allocate_largest_remainder(counts, 4 * len(rows) // 5)
    val_counts = allocate_largest_remainder(
        counts - train_counts, (counts - train_counts).total() // 2
    )
    for split, expected in (
        ("train", train_counts),
        ("val", val_counts),
        ("test", counts - train_counts - val_counts),
    ):
        assert Counter(row.label for row in rows if row.split == split) == expected


@pytest.mark.parametrize(
    "counts", [[], [1], [1] * 6, [101], [0, 7, 7, 7, 0, 2], [300, 1, 50, 3, 20, 9]]
)
def test_split_sizes_are_exact(spark, counts):
    labels = [label for label, n in enumerate(counts) for _ in range(n)]
    split_df = dataset.stratified_split(
        spark.createDataFrame(list(enumerate(labels)), "label_id bigint, label bigint")
    )
    rows = collect_by_key(split_df, "label_id")
    assert len(rows) == len(labels)
    assert_stratified(rows.values())


def test_split_depends_only_on_seed_and_rows(spark, large):
    labelled_df = dataset.filter_classes(read_table(spark, large, "photo_labels"))
    rows = plans.stratified_split(spark, large).collect()
    assert_stratified(rows)
    assert (
        abs(
            np.corrcoef(
                [(row.label_id, row.split == "train") for row in rows], rowvar=False
            )[0, 1]
        )
        < 0.05
    )

    def collect_splits(df, seed):
        return {
            row.label_id: row.split
            for row in dataset.stratified_split(df, seed).collect()
        }

    expected = {row.label_id: row.split for row in rows}
    assert (
        collect_splits(labelled_df.repartition(7, "tags"), 42)
        == expected
        != collect_splits(labelled_df, 43)
    )


def test_split_follows_hash_order_and_scans_input_twice(spark, large):
    split_df = dataset.stratified_split(
        dataset.filter_classes(read_table(spark, large, "photo_labels"))
    )
    assert get_query_plan(split_df).count(") Scan parquet") == 2
    rows = split_df.selectExpr(
        "label", seeded_hash(42, "split", "label", "label_id"), "place", "split"
    ).collect()
    for label in range(6):
        _, _, ranks, splits = zip(*sorted(row for row in rows if row.label == label))
        assert ranks == tuple(range(len(ranks)))
        assert list(splits) == sorted(splits, key=["train", "val", "test"].index)


def test_class_weights_use_count_of_one_for_missing_classes(spark):
    counts = [(0, 7, True), (1, 4, True), (2, 4, True)]
    counts_df = spark.createDataFrame(
        counts, "label long, copies long, verified boolean"
    )
    weights = dataset.class_weights(counts_df).orderBy("label").collect()
    assert [row.class_weight for row in weights] == pytest.approx(
        [1 / 3, 2 / 3, 2 / 3, 2, 2, 2]
    )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_batches_cover_every_row_once_per_epoch(spark, request, tables):
    folder = request.getfixturevalue(tables)
    labels = read_table_rows(folder, "photo_labels")
    label_ids = sorted(
        row["label_id"] for row in labels if row["semantic_bucket"] in schemas.CLASSES
    )
    rows = plans.assign_batches(spark, folder).orderBy("epoch", "label_id").collect()
    expected = [
        (label_id, epoch, rank // 32)
        for epoch in range(1, 26)
        for rank, label_id in enumerate(label_ids)
    ]
    assert [row[:3] for row in rows] == expected
    assert all(row.train_batch == row.train_place // 32 for row in rows)
    ranks = np.reshape([row.train_place for row in rows], (25, -1))
    assert (np.sort(ranks) == np.arange(len(label_ids))).all()
    correlations = np.corrcoef(np.vstack([ranks, np.arange(len(label_ids))])) - np.eye(
        26
    )
    assert np.abs(correlations).max() < 4.5 / len(label_ids) ** 0.5


def test_assign_batches_handles_empty_input(spark, empty):
    assert plans.assign_batches(spark, empty).isEmpty()


def test_prepare_dataset_matches_reference(spark, medium):
    file_names = {file["file_name"] for file in read_table_rows(medium, "class_images")}
    records = [
        (row.photo_id, row.semantic_bucket)
        for row in plans.read_features(spark, medium).collect()
    ]
    valid_records = [
        (photo_id, name)
        for photo_id, name in records
        if name in schemas.CLASSES and f"im{photo_id}.jpg" in file_names
    ]
    rows = plans.prepare_dataset(spark, medium).collect()
    train_counts = Counter(row.semantic_bucket for row in rows if row.split == "train")
    expected = [
        (
            photo_id,
            name,
            schemas.CLASSES.index(name),
            f"im{photo_id}.jpg",
            train_counts.total() / (6 * train_counts[name]),
        )
        for photo_id, name in valid_records
    ]
    assert_same_rows([(*row[:4], row.class_weight) for row in rows], expected)
    assert_stratified(rows)
