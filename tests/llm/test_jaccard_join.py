import itertools
import random

import duckdb
import numpy as np
import pytest

from lumenfold.llm import jaccard_join as module
from lumenfold.llm import queries
from lumenfold.llm.count_tree import CountTree, TokenSets
from lumenfold.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm import corpus
from tests.support.rows import assert_same_rows


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    template = corpus.random_sentence(rng, 70)
    header = corpus.random_sentence(rng, 12)
    long_text = corpus.random_sentence(rng, 8_000)
    sliding_window_words = corpus.random_sentence(rng, 140).split()
    texts = [
        *(
            f"{header} {corpus.random_sentence(rng, rng.randrange(6))}"
            for _ in range(25)
        ),
        *(apply_random_edits(rng, template, rng.randrange(4)) for _ in range(70)),
        *(
            " ".join(sliding_window_words[start : start + 50])
            for start in rng.sample(range(0, 90, 6), 15)
        ),
        *(corpus.random_sentence(rng, 40, n_kinds=2) for _ in range(20)),
        *(
            f"{' '.join(template.split()[:size])} {corpus.random_sentence(rng, 2, 10**9)}"
            for size in (12, 16, 66) * 4
        ),
        *(
            long_text,
            apply_random_edits(rng, long_text, 100),
            apply_random_edits(rng, long_text, 600),
        ),
        # Sharing 3 of 4 shingles exactly meets the similarity threshold; 2 of 3 falls below it.
        *("a b c d e f g", "A b  c d e f g h", "k l m n o p", "k l m n o p q"),
        *("one two three", "one two", "ONE", "Öl", "öl"),
    ]
    return corpus.with_edge_case_rows(texts)


def reference_jaccard_join(rows, width=5, percent=75):
    words = [corpus.split_words(text) for _, text in rows]
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in words
    ]

    def is_similar(a, b):
        return shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        )

    components = corpus.reference_connected_components(
        [doc_id for doc_id, _ in rows], is_similar
    )
    return [
        (row[0], len(s), component, n_links)
        for row, s, (n_links, component) in zip(rows, shingles, components)
    ]


def test_matches_brute_force(spark, rows):
    assert_same_rows(
        jaccard_join(corpus.documents(spark, rows)).collect(),
        reference_jaccard_join(rows),
    )


def test_matches_brute_force_with_tiny_blocks_and_slices(spark, rows, no_broadcast):
    settings = JaccardSettings(
        width=3, percent=60, n_groups=16, slice_sets=9, sizing=corpus.TINY_SIZING
    )
    assert_same_rows(
        jaccard_join(corpus.documents(spark, rows), settings).collect(),
        reference_jaccard_join(rows, 3, 60),
    )


@pytest.mark.parametrize("slice_sets", [2, 9])
def test_components_match_brute_force_without_link_counts(spark, rows, slice_sets):
    result_df = jaccard_join(
        corpus.documents(spark, rows),
        JaccardSettings(slice_sets=slice_sets),
        count_links=False,
    )
    assert_same_rows(
        result_df.collect(), [row[:3] for row in reference_jaccard_join(rows)]
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    words = corpus.random_sentence(random.Random(1), 300).split()
    tile_counts = []
    original_search = module._search_tiles

    def spy_search_tiles(classes, tiles, settings):
        tile_counts[-1] += tiles.count()
        return original_search(classes, tiles, settings)

    def make_near_duplicate(doc_id):
        edit_positions = random.Random(doc_id).sample(range(300), 3)
        return doc_id, " ".join(
            f"edit{doc_id}" if i in edit_positions else word
            for i, word in enumerate(words)
        )

    monkeypatch.setattr(module, "_search_tiles", spy_search_tiles)
    for size in (300, 1_200):
        tile_counts.append(0)
        documents_df = corpus.documents(spark, map(make_near_duplicate, range(size)))
        components_df = jaccard_join(
            documents_df, JaccardSettings(slice_sets=50), count_links=False
        )
        assert components_df.groupBy("component_id").count().collect() == [(0, size)]
    assert tile_counts[1] <= 5 * tile_counts[0]


def test_long_texts_are_not_truncated(spark):
    words = corpus.random_sentence(random.Random(4), 100_000, 10**9).split()
    rows = [
        (doc_id, " ".join(words[:size]))
        for doc_id, size in enumerate((100_000, 75_001, 56_000))
    ]
    assert_same_rows(
        jaccard_join(corpus.documents(spark, rows)).collect(),
        reference_jaccard_join(rows),
    )


def test_deduplication_keeps_one_row_per_component(spark, rows):
    documents_df = corpus.documents(spark, rows)
    deduplicated = drop_near_duplicates(documents_df)
    expected = reference_jaccard_join(rows)
    expected_ids = [row[0] for row in expected if not row[3]] + list(
        {row[2] for row in expected if row[3]}
    )
    assert deduplicated.columns == documents_df.columns
    deduplicated = deduplicated.collect()
    assert sorted((row.doc_id for row in deduplicated), key=str) == sorted(
        expected_ids, key=str
    )
    assert all(
        row[:2] in rows and row[2:] == corpus.COLLIDING_COLUMNS for row in deduplicated
    )
    assert not any(
        n_links
        for *_, n_links in reference_jaccard_join([row[:2] for row in deduplicated])
    )


def test_documents_from_one_template_skip_pairwise_search(spark, monkeypatch):
    monkeypatch.setattr(
        module, "_search", lambda *_: pytest.fail("one class needs no search")
    )
    template = corpus.random_sentence(random.Random(1), 40)
    templated_df = spark.range(5_000).selectExpr(
        "id AS doc_id", f"concat('{template} number-', id) AS text"
    )
    assert jaccard_join(templated_df).drop("doc_id").distinct().collect() == [
        (37, 0, 4_999)
    ]


def test_query_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.NEAR_COPY_GROUPS_SQL).fetchall()
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(queries.near_copy_groups(spark, small).collect(), expected)


def test_count_tree_candidates_match_overlap_bound():
    rng = np.random.default_rng(2)
    base_sets = [
        rng.choice(1 << 40, size, replace=False) for size in rng.integers(10, 400, 30)
    ]
    sets = [
        base_set[rng.random(len(base_set)) < 0.9]
        for base_set in base_sets
        for _ in range(5)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    token_sets = TokenSets(np.concatenate(sets), sizes)
    count_vectors = token_sets.count_vectors(128)
    indices = np.arange(len(sets))
    pairs = list(itertools.combinations(indices, 2))
    overlap_bounds = np.minimum(count_vectors[:, None], count_vectors).sum(axis=2)
    expected_pairs = {
        (a, b)
        for a, b in pairs
        if 175 * overlap_bounds[a, b] >= 75 * (sizes[a] + sizes[b])
    }
    assert 100 < len(expected_pairs) < len(pairs) / 20

    full_tree, head_tree, tail_tree = (
        CountTree(count_vectors, sizes, members)
        for members in (indices, indices[:7], indices[7:])
    )
    left, right = full_tree.candidates(full_tree, 75)
    assert sorted(tuple(sorted(pair)) for pair in zip(left, right)) == sorted(
        expected_pairs
    )
    assert set(zip(*head_tree.candidates(tail_tree, 75))) == {
        (a, b) for a, b in expected_pairs if a < 7 <= b
    }
    assert token_sets.overlaps(left, right).tolist() == [
        len({*sets[a]} & {*sets[b]}) for a, b in zip(left, right)
    ]


def test_empty_table(spark):
    assert jaccard_join(corpus.documents(spark, [])).collect() == []
