import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.llm import decontamination, queries
from lumenfold.llm.decontamination import (
    TilingSettings,
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
    flag_contaminated,
)
from tests.llm import corpus
from tests.support.rows import assert_same_rows, read_table_rows

TOKENS_STRATEGY = st.lists(st.integers(0, 2), max_size=40)


def reference_greedy_tiling(item, document, min_tile):
    """Repeatedly mark the longest unmarked match as a tile, breaking ties by earliest position."""
    item, document, tiles = list(item), list(document), []
    while True:
        lengths = {}
        for i in reversed(range(len(item))):
            for j in (
                j
                for j, word in enumerate(document)
                if word is not None and word == item[i]
            ):
                lengths[i, j] = lengths.get((i + 1, j + 1), 0) + 1
        neg_length, i, j = min(
            ((-length, *start) for start, length in lengths.items()), default=(0, 0, 0)
        )
        if -neg_length < min_tile:
            return sorted(tiles)
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length] = document[j : j - neg_length] = [None] * -neg_length


@settings(max_examples=500, deadline=None)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY, st.integers(1, 4))
def test_running_karp_rabin_matches_reference_tiling(item, document, min_tile):
    assert greedy_string_tiling(item, document, min_tile) == reference_greedy_tiling(
        item, document, min_tile
    )


@pytest.fixture(scope="module")
def items():
    rng = random.Random(7)
    texts = [corpus.random_sentence(rng, 40) for _ in range(3)]
    texts += [
        f"which of the following is true {corpus.random_sentence(rng, size)}"
        for size in (2, 6, 7, 30, 30)
    ]
    texts += [
        "la " * 12,
        "too short",
        "Who wrote Hamlet?",
        "两",
        "一年有多少个月份？",
        "",
        None,
    ]
    return [*enumerate(texts), (0, texts[0]), (None, texts[1])]


@pytest.fixture(scope="module")
def rows(items):
    rng, words = random.Random(9), items[0][1].split()
    chunks = [" ".join(words[start : start + 5]) for start in range(0, 40, 5)]
    texts = [
        f"{corpus.random_sentence(rng, 3_000)} {items[0][1]}",
        " filler ".join(reversed(chunks)),
        " ".join(words[:20]),
        ", ".join(items[1][1].upper().split()) + " " + items[2][1],
        " ".join(words[:19] * 3),
        " ".join(rng.sample(words, 40)),
        "la " * 50,
        items[6][1],
        "She asked: who wrote 'Hamlet', and was it too short? Who wrote it?",
        "老师问我们一年有多少个月份，两个学生知道。",
        "一年有多少天",
        *(
            f"Which of the following is true? {corpus.random_sentence(rng, 30)}"
            for _ in range(10)
        ),
    ]
    return corpus.with_edge_case_rows(texts)


@pytest.fixture(scope="module")
def leaks(rows, items):
    matches = []
    for (doc_id, text), (item_id, item) in (
        (row, item) for row in set(rows) for item in set(items)
    ):
        item_words, doc_words = (
            re.findall(r"[一-鿿]|[^\W一-鿿]+", (raw_text or "").lower())
            for raw_text in (item, text)
        )
        tiles = reference_greedy_tiling(
            item_words, doc_words, min(max(len(item_words), 1), 4)
        )
        n_covered = sum(length for *_, length in tiles)
        if (
            tiles
            and n_covered >= min(8, len(item_words))
            and (coverage := n_covered / len(item_words)) >= 0.5
        ):
            matches.append((doc_id, item_id, coverage, tiles, text))
    return matches


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id", "2 AS item"
    )


@pytest.mark.parametrize("max_filter_bits", [1 << 28, 0])
def test_matches_brute_force(spark, rows, items, leaks, max_filter_bits, request):
    if not max_filter_bits:
        request.getfixturevalue("no_broadcast")
    tiling_settings = TilingSettings(max_filter_bits=max_filter_bits)
    actual = find_contamination(
        corpus.documents(spark, rows), benchmark(spark, items), tiling_settings
    ).collect()
    assert_same_rows(actual, [leak[:4] for leak in leaks])
    assert {row.doc_id: row.coverage for row in actual if row.item_id == 0} == {
        0: 1.0,
        1: 1.0,
        2: 0.5,
    }


def test_drops_only_contaminated_rows(spark, rows, items, leaks):
    contaminated = {(doc_id, text) for doc_id, *_, text in leaks}
    clean_rows = drop_contaminated(
        corpus.documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert_same_rows(
        clean_rows,
        [(*row, *corpus.COLLIDING_COLUMNS) for row in rows if row not in contaminated],
    )


def test_flags_each_row_with_best_matching_item(spark, rows, items, leaks):
    expected = []
    for doc_id, text in rows:
        doc_leaks = [
            leak[1:4] for leak in leaks if (leak[0], leak[4]) == (doc_id, text)
        ]
        best_match = min(
            doc_leaks,
            key=lambda leak: (-leak[1], leak[0] is not None, leak[0]),
            default=(None, 0.0, None),
        )
        expected.append((doc_id, bool(doc_leaks), len(doc_leaks), *best_match))
    assert_same_rows(
        flag_contaminated(
            corpus.documents(spark, rows), benchmark(spark, items)
        ).collect(),
        expected,
    )


def test_detects_short_and_cjk_items_but_ignores_boilerplate(spark):
    items = [
        (7, "Who wrote Hamlet?"),
        (3, "who wrote hamlet"),
        (1, "which of the following is true of cats"),
    ]
    items += [(5, "水的沸点是多少度？")]
    long_text = corpus.random_sentence(random.Random(0), 100_000)
    rows = [
        (0, f"{long_text} Who wrote Hamlet?"),
        (1, "Tell me which of the following you like"),
        (2, "请问水的沸点是多少度呢"),
    ]
    expected = [(0, True, 2, 3, 1.0, [(0, 100_000, 3)]), (1, False, 0, None, 0.0, None)]
    expected += [(2, True, 1, 5, 1.0, [(0, 2, 8)])]
    assert_same_rows(
        flag_contaminated(
            corpus.documents(spark, rows), benchmark(spark, items)
        ).collect(),
        expected,
    )


def test_skewed_item_is_tiled_once_per_excerpt_across_partitions(
    spark, items, no_broadcast, monkeypatch
):
    words = items[0][1].split()
    partition_ids = []
    original_tiled = decontamination._tiled

    def spy_tiled(pairs_df, tiling_settings):
        partition_ids.extend(
            row[0] for row in pairs_df.selectExpr("spark_partition_id()").collect()
        )
        return original_tiled(pairs_df, tiling_settings)

    rows = [
        (n, f"{'x ' * (n % 7)}{' '.join(words[n % 10 : 30 + n // 10 % 10])} y{n}")
        for n in range(3_000)
    ]
    monkeypatch.setattr(decontamination, "_tiled", spy_tiled)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = find_contamination(
            corpus.documents(spark, rows), benchmark(spark, items[:1])
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((row.doc_id, row.tiles[0].doc_start) for row in actual) == [
        (n, n % 7) for n in range(3_000)
    ]
    assert len(partition_ids) == 100 and len(set(partition_ids)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_table_rows(medium, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_table_rows(medium, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, medium)
        .select("doc_id", "contaminated")
        .collect(),
        expected,
    )


def test_empty_tables(spark, items):
    assert (
        flag_contaminated(
            corpus.documents(spark, []), benchmark(spark, items)
        ).collect()
        == []
    )
    result_df = flag_contaminated(
        corpus.documents(spark, [(1, "a b c d e")]), benchmark(spark, [])
    )
    assert result_df.collect() == [(1, False, 0, None, 0.0, None)]
