"""Detect benchmark items in documents using greedy string tiling (Wise, 1993), even if their parts were reordered.

Documents and items are joined on *seeds*, which are hashes of word n-grams of the minimum tile length. Pairs whose
shared seeds could cover enough of the item are tiled: the longest common passage is marked on both sides, then the
longest remaining one, and so on. An item has leaked if the tiles cover enough of its words.

Each document is first reduced to an *excerpt*: the passages made up of benchmark seeds. Every tile lies within an
excerpt, and identical excerpts are tiled only once. Case and punctuation are ignored, each character of a script
written without spaces counts as a word, and words are compared by their 63-bit hashes.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from lumenfold.functions.sql import exprs
from lumenfold.llm.arrays import (
    HASH_BASE,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    hash_windows,
)
from lumenfold.llm.staging import ScratchSpace, stage
from lumenfold.llm.text import (
    tokenize_without_punctuation,
    hash_strings,
    map_text_batches,
    split_unspaced_scripts,
)
from lumenfold.llm.verdicts import TEXT_KEY_SQL, join_verdicts
from lumenfold.operators.distribution import lookup_join

MODULUS = (1 << 61) - 1
# Keeps the seed filter's false positive rate low enough that most documents produce no excerpt.
BITS_PER_SEED = 1 << 14
TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, length: long>>"
TILES_ARROW_TYPE = pa.list_(
    pa.struct({"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()})
)


@dataclass(frozen=True)
class TilingSettings:
    """Match thresholds: tiles have at least ``min_tile`` words and must cover a ``min_coverage`` fraction of the item.

    They must also cover ``min_words`` words, or all of a shorter item, so that a single common phrase does not flag a
    document. An item shorter than ``min_tile`` is matched as a single tile.

    Documents are prefiltered with a bitset of benchmark seeds that has at most ``max_filter_bits`` bits. A more
    saturated filter passes more false positives on to the join, but does not change the result.
    """

    min_tile: int = 4
    min_coverage: float = 0.5
    min_words: int = 8
    max_filter_bits: int = 1 << 28

    def __post_init__(self):
        if self.min_tile < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "tiles need at least one word, and the coverage must be above 0 and at most 1"
            )


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for each benchmark item (``item_id, text``) found in a document.

    Tile offsets and lengths are in words. Ties between equally long matches are broken by position in the item, then
    by position in the document. Rows with the same id and text are deduplicated in both inputs. Texts are never
    truncated. An item with no words or a null text never matches.
    """
    return _match_benchmark_items(documents, benchmark, settings).drop("text_key")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` for every document, plus its best match's ``item_id, coverage, tiles``.

    The best match has the highest coverage, with ties broken by lowest ``item_id``. A clean document has a coverage
    of 0 and null ``item_id`` and ``tiles``.
    """
    grouped = _match_benchmark_items(documents, benchmark, settings).groupBy(
        "doc_id", "text_key"
    )
    verdicts = grouped.agg(
        *exprs(
            "count(*) AS n_items",
            "min(struct(-coverage AS rank, item_id, tiles)) AS best",
        )
    )
    return join_verdicts(documents, verdicts, "doc_id").selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.rank, 0) AS coverage",
        "best.tiles",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = TilingSettings(),
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    verdicts = stage(
        _match_benchmark_items(documents, benchmark, settings)
        .select("doc_id", "text_key")
        .distinct(),
        "contaminated",
    )
    return join_verdicts(documents, verdicts).filter("text_key IS NULL").select("row.*")


def greedy_string_tiling(
    item: Sequence[int], document: Sequence[int], min_tile: int
) -> list[Tile]:
    """Tile two sequences with their common substrings, longest first, using running Karp-Rabin matching.

    Each scan hashes the unmarked windows of one length and extends matching windows to maximal matches. These are
    marked in descending order of length. If a match overlaps an existing tile, its unmarked parts are requeued. The
    window length is then halved, down to ``min_tile``.
    """
    item_unmarked = bytearray(b"\1" * len(item))
    doc_unmarked = bytearray(b"\1" * len(document))

    def is_unmarked_match(i: int, j: int) -> bool:
        in_bounds = 0 <= i < len(item) and 0 <= j < len(document)
        return (
            in_bounds
            and item_unmarked[i]
            and doc_unmarked[j]
            and item[i] == document[j]
        )

    def match_length(i: int, j: int) -> int:
        length = 0
        while is_unmarked_match(i + length, j + length):
            length += 1
        return length

    tiles = []
    n_scans = (min(len(item), len(document)) // min_tile).bit_length()
    for window in (min_tile << shift for shift in reversed(range(n_scans))):
        item_starts, queue = defaultdict(list), []
        for i, fingerprint in _rolling_hashes(item, item_unmarked, window):
            item_starts[fingerprint].append(i)
        for j, fingerprint in (
            _rolling_hashes(document, doc_unmarked, window) if item_starts else ()
        ):
            queue += [
                (-match_length(i, j), i, j)
                for i in item_starts.get(fingerprint, ())
                if not is_unmarked_match(i - 1, j - 1)
            ]
        heapq.heapify(queue)
        while queue and (length := -queue[0][0]) >= window:
            _, i, j = heapq.heappop(queue)
            if match_length(i, j) == length:
                tiles.append(Tile(i, j, length))
                item_unmarked[i : i + length] = doc_unmarked[j : j + length] = bytes(
                    length
                )
                continue
            offset = 0
            while (
                length - offset >= window
                and (start := item_unmarked.find(1, i + offset, i + length)) >= 0
            ):
                fragment_length = match_length(start, j + start - i)
                if fragment_length >= window:
                    heapq.heappush(queue, (-fragment_length, start, j + start - i))
                offset = start - i + fragment_length + 1
    return sorted(tiles)


def _rolling_hashes(
    tokens: Sequence[int], unmarked: bytearray, window: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of unmarked tokens."""
    outgoing_weight = pow(HASH_BASE, window, MODULUS)
    fingerprint = 0
    run_length = 0
    for position, token in enumerate(tokens):
        fingerprint, run_length = (
            (fingerprint * HASH_BASE + token, run_length + 1)
            if unmarked[position]
            else (0, 0)
        )
        if run_length > window:
            fingerprint -= tokens[position - window] * outgoing_weight
        fingerprint %= MODULUS
        if run_length >= window:
            yield position - window + 1, fingerprint


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    with ScratchSpace(documents.sparkSession, "tiling") as scratch:
        items = scratch.stage(_prepare_benchmark_items(benchmark, settings))
        excerpts = scratch.stage(
            _extract_excerpts(documents, _broadcast_seed_filter(items, settings))
        )
        unique_excerpts = scratch.stage(
            excerpts.select("excerpt", "seeds", "words").dropDuplicates(["excerpt"])
        )
        pairs = scratch.stage(
            _find_candidate_pairs(
                unique_excerpts, scratch.stage(_select_join_seeds(items, settings))
            )
        )
        # Tile after the join on excerpt, so the pairs of a frequently quoted item are spread across all tasks.
        pairs = lookup_join(pairs, items.drop("seeds"), "item", ["excerpt"]).join(
            unique_excerpts.drop("seeds"), "excerpt"
        )
        tiled = scratch.stage(_tiled(pairs, settings))
        matches = lookup_join(
            excerpts.drop("seeds", "words"), tiled, "excerpt", ["doc_id", "text_key"]
        )
        tiles_sql = "transform(tiles, t -> struct(t.item_start, places[t.doc_start] AS doc_start, t.length)) AS tiles"
        doc_matches = matches.selectExpr(
            "doc_id", "text_key", "item", "item_id", "coverage", tiles_sql
        )
        return stage(doc_matches.distinct().drop("item"), "leaks")


def _tiled(pairs: DataFrame, settings: TilingSettings) -> DataFrame:
    """Tile each pair and keep those whose ``tiles`` cover enough of the item. ``doc_start`` indexes the excerpt."""

    @arrow_udf(TILES_SCHEMA)
    def compute_tiles(items: pa.Array, excerpts: pa.Array) -> pa.Array:
        sequence_pairs = (
            [words.values.to_numpy().tolist() for words in pair]
            for pair in zip(items, excerpts)
        )
        tiles = [
            greedy_string_tiling(item, excerpt, min(settings.min_tile, len(item)))
            for item, excerpt in sequence_pairs
        ]
        return pa.array(tiles, TILES_ARROW_TYPE)

    tiled = pairs.withColumn(
        "tiles", compute_tiles.asNondeterministic()("item_words", "words")
    )
    with_counts = tiled.withColumn(
        "n_covered",
        expr("aggregate(tiles.length, 0L, (total, length) -> total + length)"),
    )
    filtered = with_counts.filter(
        f"n_covered >= least({settings.min_words}, size(item_words))"
    )
    with_coverage = filtered.selectExpr(
        "excerpt",
        "item",
        "item_id",
        "n_covered / size(item_words) AS coverage",
        "tiles",
    )
    return with_coverage.filter(col("coverage") >= settings.min_coverage)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_unspaced_scripts(tokenize_without_punctuation(texts))
    return hash_strings(words.values), words.offsets


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    def hash_items(batch: pa.RecordBatch) -> dict:
        hashes, offsets = _hash_words(batch["text"])
        word_counts = np.diff(offsets)
        widths = np.clip(word_counts, 1, settings.min_tile)
        n_seeds = word_counts - widths + 1
        starts = concat_ranges(offsets[:-1], n_seeds)
        widths = widths.repeat(n_seeds)
        seeds = np.zeros(len(starts), np.int64)
        for width in np.unique(widths):
            seeds[widths == width] = hash_windows(hashes, width)[
                starts[widths == width]
            ]
        list_columns = {
            "item_words": to_list_array(hashes, offsets),
            "seeds": to_list_array(seeds, lengths_to_offsets(n_seeds)),
        }
        return {"item_id": batch["item_id"], **list_columns}

    unique_items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    items = map_text_batches(
        unique_items,
        hash_items,
        "item_id long, item_words array<long>, seeds array<long>",
    )
    return items.withColumn("item", monotonically_increasing_id())


class _SeedFilter(NamedTuple):
    """The distinct seed lengths in words, and a single-hash Bloom filter indexed by each seed's low-order bits."""

    widths: list[int]
    bits: np.ndarray

    def passes(self, seeds: np.ndarray) -> np.ndarray:
        return self.bits[(seeds >> 6) & (len(self.bits) - 1)] >> (seeds & 63) & 1


def _broadcast_seed_filter(
    items: DataFrame, settings: TilingSettings
) -> Broadcast[_SeedFilter]:
    seeds = items.selectExpr(
        f"least(size(item_words), {settings.min_tile}) AS width",
        "explode(seeds) AS seed",
    )
    n_seeds, widths = seeds.selectExpr(
        "approx_count_distinct(seed)", "sort_array(collect_set(width))"
    ).first()
    n_bits = max(min(BITS_PER_SEED * n_seeds, settings.max_filter_bits), 64)
    bits = np.zeros(1 << (n_bits.bit_length() - 7), np.int64)
    grouped = seeds.groupBy(expr(f"shiftright(seed, 6) & {len(bits) - 1}"))
    indices, bitmasks = (
        grouped.agg(expr("bit_or(shiftleft(1L, int(seed & 63)))")).toArrow().columns
    )
    bits[indices.to_numpy()] = bitmasks.to_numpy()
    return items.sparkSession.sparkContext.broadcast(_SeedFilter(widths, bits))


def _extract_excerpts(
    documents: DataFrame, seed_filter: Broadcast[_SeedFilter]
) -> DataFrame:
    """Return each document's ``seeds`` that pass the filter, the ``words`` they span and their positions (``places``).

    Documents with no such seeds are dropped. Each passage is prefixed with a -1 separator. Word hashes are never
    negative, so a tile cannot cross a passage boundary.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        hashes, word_offsets = _hash_words(batch["text"])
        hits = [np.zeros((4, 0), np.int64)]
        for width in seed_filter.value.widths:
            seeds = hash_windows(hashes, width)
            starts = np.flatnonzero(seed_filter.value.passes(seeds))
            doc_indices = np.searchsorted(word_offsets, starts, "right") - 1
            within_doc = starts + width <= word_offsets[doc_indices + 1]
            hits.append(
                np.stack(
                    [starts, doc_indices, seeds[starts], np.full(len(starts), width)]
                )[:, within_doc]
            )
        hits = np.hstack(hits)
        starts, doc_indices, seeds, widths = hits[:, np.argsort(hits[0], kind="stable")]
        doc_indices = doc_indices[is_run_start(doc_indices)]
        positions = np.unique(concat_ranges(starts, widths))
        doc_bounds = np.append(word_offsets[doc_indices], len(hashes))
        passage_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, doc_bounds)
        )
        words = np.insert(hashes[positions], passage_starts, -1)
        positions = np.insert(positions, passage_starts, positions[passage_starts])
        offsets = np.searchsorted(positions, doc_bounds)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "text_key": batch["text_key"].take(doc_indices),
            "seeds": to_list_array(seeds, np.searchsorted(starts, doc_bounds)),
            "words": to_list_array(words, offsets),
            "places": to_list_array(
                positions - np.repeat(doc_bounds[:-1], np.diff(offsets)), offsets
            ),
        }

    schema = "doc_id long, text_key long, seeds array<long>, words array<long>, places array<long>"
    excerpts = map_text_batches(
        documents.selectExpr("bigint(doc_id) AS doc_id", TEXT_KEY_SQL, "text"),
        extract_batch,
        schema,
    )
    return excerpts.withColumn("excerpt", expr("unhex(md5(string(words)))"))


def _select_join_seeds(items: DataFrame, settings: TilingSettings) -> DataFrame:
    """Return the join keys as ``seed, item``, with ``n_needed``, the number of the item's rows a candidate must match.

    A leak shares at least ``n_least`` seeds with its item, since each seed covers ``min_tile`` words. Up to
    ``n_least - 1`` seeds can therefore be pruned without false negatives (prefix filtering). The most frequent seeds
    are pruned first, such as those of a question template, which would otherwise pair every document containing them
    with every item that uses the template.
    """
    min_shared_sql = f"bigint(ceil(floor(size(item_words) * {settings.min_coverage}D) / {settings.min_tile}))"
    seeds = items.selectExpr(
        "item", f"greatest({min_shared_sql}, 1) AS n_least", "explode(seeds) AS seed"
    )
    seed_counts = seeds.groupBy("seed").agg(count("*").alias("n_uses"))
    is_pruned_sql = "n_uses > 1 AND row_number() OVER (PARTITION BY item ORDER BY n_uses DESC, seed) < n_least AS left_out"
    ranked = lookup_join(seeds, seed_counts, "seed", ["item"]).selectExpr(
        "*", is_pruned_sql
    )
    with_thresholds = ranked.selectExpr(
        "*", "n_least - count_if(left_out) OVER (PARTITION BY item) AS n_needed"
    )
    return with_thresholds.filter("NOT left_out").select("seed", "item", "n_needed")


def _find_candidate_pairs(excerpts: DataFrame, item_seeds: DataFrame) -> DataFrame:
    seeds = excerpts.selectExpr("excerpt", "explode(array_distinct(seeds)) AS seed")
    match_counts = (
        lookup_join(seeds, item_seeds, "seed", ["excerpt"])
        .groupBy("excerpt", "item", "n_needed")
        .count()
    )
    return match_counts.filter("count >= n_needed").select("excerpt", "item")
