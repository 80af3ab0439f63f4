"""Small synthetic corpora and reference implementations of logic shared by several operators."""

import random
import re
import string

from lumenfold.llm.parcels import TaskLimits

# Small enough that a few hundred rows span many blocks and shards, and parcels exceed the fan-out and must be relayed.
TINY_SIZING = TaskLimits(block_bytes=3_000, shard_records=700, fan_out=4)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree",
    "ÄÖ İ ß no\xa0break\x1cseparator\x85 nul\x00byte 日本語 🙂🙂",
    "x" * 5_000,
]
# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "score",
    "row",
    "text_key",
    "digest",
    "stays",
    "place",
    "value",
    "f",
    "c",
    "found",
    "toxic",
    "a.b",
)


def random_sentence(rng: random.Random, n_words: int, n_kinds: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(n_kinds)}" for _ in range(n_words))


def documents(spark, rows, n_partitions=3):
    """Create a ``doc_id, text`` DataFrame with extra columns that test for column name collisions."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), n_partitions),
        "doc_id long, text string",
    )
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def with_edge_case_rows(texts):
    """Assign IDs to the texts, then add edge-case texts, a duplicate row, and duplicate, null and negative IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    edge_case_id_rows = [
        (2, "another text under a used id"),
        (None, texts[3]),
        (None, "a text without id"),
        (-7, None),
    ]
    return [*rows, rows[1], *edge_case_id_rows]


def split_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def reference_connected_components(ids, has_edge):
    """Return each row's degree and the smallest ID in its connected component, computed by brute force."""
    nodes = range(len(ids))
    neighbors = [[b for b in nodes if a != b and has_edge(a, b)] for a in nodes]
    results = []
    for node in nodes:
        visited, queue = {node}, [node]
        for current in queue:
            queue += set(neighbors[current]) - visited
            visited.update(neighbors[current])
        results.append(
            (
                len(neighbors[node]),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return results
