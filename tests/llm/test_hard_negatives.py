"""Tests for hard-negative mining and its exact arithmetic, checked against Python integers on synthetic vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from lumenfold.llm import queries
from lumenfold.llm.hard_negatives import MiningSettings, mine_hard_negatives
from lumenfold.llm.residues import (
    MAX_EXACT_TERMS,
    PRIMES,
    ResidueMatrix,
    exact_inner_products,
    select_primes,
)
from tests.support.rows import assert_same_rows, read_table_rows

ALL = slice(None)
COLLIDING_COLUMNS = (
    "row",
    "part",
    "is_anchor",
    "windows",
    "score",
    "rank",
    "content",
    "a.b",
)


def exact_products(left, right):
    return exact_inner_products(
        ResidueMatrix(np.array(left)), ALL, ResidueMatrix(np.array(right)), ALL
    ).tolist()


def make_vector_df(spark, rows, label_type="int"):
    df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<double>, label {label_type}"
    )
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def reference_triplets(rows, anchor_stride, settings):
    valid_rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_index, (anchor_id, anchor, label) in enumerate(valid_rows):
        if anchor_id % anchor_stride == 0:
            candidates = [
                row
                for i, row in enumerate(valid_rows)
                if i != anchor_index and len(row[1]) == len(anchor)
            ]
            ranked = sorted(
                (-sum(map(int.__mul__, anchor, v)), vec_id, other_label == label)
                for vec_id, v, other_label in candidates
            )
            # Sort keys are negated scores, so the most similar candidates come first.
            for positive_key, positive_id, _ in [row for row in ranked if row[2]][
                : settings.n_positives
            ]:
                lower_bound, upper_bound = (
                    -positive_key * percent for percent in settings.window
                )
                negatives = [
                    row
                    for row in ranked
                    if not row[2] and lower_bound <= -100 * row[0] <= upper_bound
                ]
                for rank, (negative_key, negative_id, _) in enumerate(
                    negatives[: settings.n_negatives], 1
                ):
                    yield anchor_id, positive_id, rank, negative_id, -positive_key, -negative_key


@pytest.mark.parametrize(
    "width, largest",
    [(1, 5), (64, 200), (64, 10**5), (3, 1_700_000_000), (3_000, 10**7)],
)
def test_inner_products_are_exact_beyond_float32_precision(width, largest):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(-largest, largest + 1, (n, width)) for n in (20, 30))
    left[0], right[0], right[1] = largest, largest, -largest
    assert (
        exact_products(left, right)
        == (left.astype(object) @ right.astype(object).T).tolist()
    )


@pytest.mark.parametrize("width", [MAX_EXACT_TERMS, 3 * MAX_EXACT_TERMS + 1])
def test_inner_products_are_exact_for_largest_residues(width):
    rows = [
        [sign * (prime // 2 + prime * 1_000)] * width
        for prime in PRIMES
        for sign in (1, -1)
    ]
    assert exact_products(rows, rows) == [
        [a[0] * b[0] * width for b in rows] for a in rows
    ]


def test_scores_preserve_sign_at_range_boundaries():
    for n_primes in range(1, len(PRIMES)):
        boundary = math.prod(PRIMES[:n_primes]) // 4
        assert (
            len(select_primes(boundary * 0.99))
            == n_primes
            < len(select_primes(boundary * 1.02))
        )
        values = [
            [sign * (boundary - offset)] for sign in (1, -1) for offset in range(60)
        ]
        assert exact_products(values, [[1]]) == values
    with pytest.raises(OverflowError):
        exact_products([[2**32]], [[2**31]])


@pytest.mark.parametrize(
    "settings",
    [
        MiningSettings(block_values=300),
        MiningSettings(scale=2, n_positives=2, n_negatives=4, window=(0, 100)),
        MiningSettings(scale=3e8, block_values=2_000),
    ],
)
def test_triplets_match_brute_force_on_edge_case_rows(spark, settings):
    rng = random.Random(0)
    rows = [
        (n, [rng.gauss(0, 0.5) for _ in range(6)], rng.choice([0, 0, 0, 1, 2, -3]))
        for n in range(-20, 500)
    ]
    rows += [(600 + n, rows[0][1], n % 2) for n in range(60)]
    rows += [
        (700 + n, [rng.uniform(-1, 1) for _ in range(2)], n % 3) for n in range(40)
    ]
    edge_case_vectors = [
        None,
        [],
        [],
        [],
        [0.0] * 6,
        [0.0] * 6,
        [None] * 6,
        [math.nan] * 6,
        [1, 1, 1, 1, 1, math.inf],
    ]
    rows += [
        (800 + 5 * n, vector and [x and float(x) for x in vector], n // 3)
        for n, vector in enumerate(edge_case_vectors)
    ]
    rows += [
        rows[5],
        (5, rows[9][1], 1),
        (None, rows[0][1], 0),
        (900, rows[0][1], None),
        (905, rows[1][1], 77),
    ]
    actual = mine_hard_negatives(
        make_vector_df(spark, rows), col("vec_id") % 5 == 0, settings
    ).collect()
    assert len(actual) > 500
    assert_same_rows(actual, reference_triplets(rows, 5, settings))


def test_window_is_inclusive_and_ties_break_by_smaller_id(spark):
    scores = {
        1: (100, "cat"),
        2: (96, "dog"),
        4: (95, "dog"),
        3: (95, "fox"),
        5: (50, "dog"),
        6: (49, "dog"),
    }
    rows = [(0, [1.0], "cat"), (7, [-4.0], "cat"), (8, [-3.0], "dog")]
    rows += [
        (vec_id, [float(score)], label) for vec_id, (score, label) in scores.items()
    ]
    settings = MiningSettings(scale=1, n_negatives=9)
    triplets_df = mine_hard_negatives(
        make_vector_df(spark, rows, "string"), col("vec_id") == 0, settings
    )
    assert_same_rows(
        triplets_df.collect(),
        [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 95), (0, 1, 3, 5, 100, 50)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, [1.0], 0), (1, [0.9], 1)]]
)
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    triplets_df = mine_hard_negatives(make_vector_df(spark, rows), col("vec_id") == 0)
    assert triplets_df.collect() == []
    assert [dtype for _, dtype in triplets_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_raises_when_scores_overflow_int64(spark):
    with pytest.raises(PySparkException, match="smaller scale"):
        mine_hard_negatives(
            make_vector_df(spark, [(0, [1e9], 0), (1, [1e9], 0)]), lit(True)
        )


def test_query_matches_brute_force(spark, large):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(large, "embeddings")
    ]
    actual = queries.hard_negative_triplets(spark, large).collect()
    assert len(actual) == 40 * 5 * 3
    assert_same_rows(
        actual, reference_triplets(rows, 50, MiningSettings(256, 5, 3, (50, 95)))
    )
