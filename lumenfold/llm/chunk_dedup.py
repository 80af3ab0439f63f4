"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends wherever its top bits are zero. Boundaries depend only
on the last few bytes, so a passage is chunked the same way at any position and an insertion affects only nearby chunks.

Chunks are short so that little of a duplicate passage is missed at its edges. Because short phrases repeat by chance,
each chunk's digest also covers the following chunks until it spans ``min_bytes``. All chunks covered by a previously
seen digest are removed.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, xxhash64

from lumenfold.llm import parcels
from lumenfold.llm.arrays import (
    HASH_BASE,
    to_list_array,
    group_rows,
    sum_by_group,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from lumenfold.llm.parcels import ShardLookup, Records, TaskLimits
from lumenfold.llm.staging import ScratchSpace, sort_globally, stage
from lumenfold.llm.text import SPACE_BYTE, to_byte_buffer, hash_slices, from_byte_buffer

GEAR_BITS = 16
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
INVERSE_BASE = pow(HASH_BASE, -1, 1 << 64)
# Limit, in bytes, on how far the edge of a removed passage may move inward to avoid splitting a word.
MAX_BOUNDARY_SHIFT = 32

RESULT_SCHEMA = (
    "doc_id long, text string, n_chunks long, n_removed_chunks long, n_removed_bytes long, "
    "removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChunkSettings:
    """Chunking parameters. On average, one position in ``2 ** cut_bits`` is a candidate boundary.

    A candidate closer than ``min_chunk`` bytes to the previous one is skipped, and a boundary is forced after
    ``max_chunk`` bytes. Duplicates shorter than ``min_bytes`` are kept. With ``min_bytes=1``, each chunk is
    deduplicated by its own digest alone.
    """

    cut_bits: int = 4
    min_chunk: int = 4
    max_chunk: int = 128
    min_bytes: int = 160
    sizing: TaskLimits = TaskLimits(block_bytes=8 << 20)

    def __post_init__(self):
        if not (
            0 < self.cut_bits <= GEAR_BITS
            and 0 < self.min_chunk <= self.max_chunk
            and self.min_bytes > 0
        ):
            raise ValueError(
                f"chunk sizes must be positive and in order, with 1 to {GEAR_BITS} cut bits"
            )


class ChunkRuns(NamedTuple):
    """Shortest chunk ranges ``[first, stop)`` spanning ``min_bytes``: one from each chunk, one to each text's end."""

    first: np.ndarray
    stop: np.ndarray
    digests: list[np.ndarray]


def remove_repeated_passages(
    documents: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return each ``doc_id, text`` row with duplicate passages removed, along with details of the removals.

    ``removed`` lists byte ranges in the original text; ``n_chunks``, ``n_removed_chunks`` and ``n_removed_bytes`` are
    per-document counts. The first occurrence is kept, ordered by id (nulls last), then text hash, then position in the
    text. Among duplicate rows, only one keeps its passages. Characters and words of typical length are never split.
    Null text becomes an empty string, and long text is chunked without truncation.
    """

    def build_block(batch: pa.RecordBatch) -> dict:
        return {
            "rows": parcels.pack_rows(batch),
            "n_records": batch.nbytes >> settings.cut_bits,
        }

    def build_lookup_requests(block: dict) -> Records:
        data, offsets = to_byte_buffer(parcels.unpack_rows(block["rows"])["text"])
        digests = _build_chunk_runs(
            data,
            offsets,
            find_chunk_boundaries(data, offsets, settings),
            settings.min_bytes,
        ).digests
        first_indices, _ = group_rows(digests)
        return [column[first_indices] for column in digests], []

    def deduplicate_block(block: dict, responses: pa.Table) -> dict:
        rows = parcels.unpack_rows(block["rows"])
        data, offsets = to_byte_buffer(rows["text"])
        boundaries = find_chunk_boundaries(data, offsets, settings)
        runs = _build_chunk_runs(data, offsets, boundaries, settings.min_bytes)
        first_indices, _ = group_rows(runs.digests)
        (seen_before,) = lookup.replies(
            responses, [column[first_indices] for column in runs.digests]
        )
        duplicates = np.delete(
            np.arange(len(runs.first)), first_indices[seen_before == 0]
        )
        return {
            "doc_id": rows["doc_id"],
            **_remove_chunk_runs(
                data, offsets, boundaries, runs.first[duplicates], runs.stop[duplicates]
            ),
        }

    source_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    sorted_df = sort_globally(source_df, asc_nulls_last("doc_id"), xxhash64("text"))
    with ScratchSpace(documents.sparkSession, "chunks") as scratch:
        blocks, n_shards = parcels.write_document_blocks(
            sorted_df, build_block, "rows binary", scratch, settings.sizing
        )
        lookup = ShardLookup(
            blocks.n_numbers,
            n_shards,
            n_asked=2,
            n_replied=1,
            fan_out=settings.sizing.fan_out,
        )
        responses_df = scratch.stage(
            lookup.ask(blocks, build_lookup_requests, _seen_in_earlier_block)
        )
        return stage(
            parcels.cogroup_blocks(
                blocks.frame, responses_df, deduplicate_block, RESULT_SCHEMA
            ),
            "without-repeats",
        )


def compute_gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR_TABLE[byte]`` at every byte, resetting per text. The window doubles per step."""
    hashes = GEAR_TABLE[data]
    for step in range(GEAR_BITS.bit_length() - 1):
        window = 1 << step
        shifted = np.zeros_like(hashes)
        np.left_shift(hashes[:-window], window, out=shifted[window:])
        shifted[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), window))] = 0
        hashes += shifted
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, settings: ChunkSettings
) -> np.ndarray:
    """Return the start offset of every chunk across all texts, followed by the final end offset."""
    candidates = (
        np.flatnonzero(
            compute_gear_hashes(data, offsets) < 1 << (GEAR_BITS - settings.cut_bits)
        )
        + 1
    )
    previous = np.maximum(
        np.append(0, candidates)[:-1], offsets[np.searchsorted(offsets, candidates) - 1]
    )
    boundaries = np.sort(
        np.concatenate(
            [candidates[candidates - previous >= settings.min_chunk], offsets]
        )
    )
    boundaries = boundaries[is_run_start(boundaries)]
    n_parts = -(-np.diff(boundaries) // settings.max_chunk)
    return np.append(
        np.repeat(boundaries[:-1], n_parts)
        + settings.max_chunk * concat_ranges(0, n_parts),
        len(data),
    )


def _build_chunk_runs(
    data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray, min_bytes: int
) -> ChunkRuns:
    """Build the chunk runs and their 95-bit digests, each made of two polynomial hashes over the chunk hashes."""
    text_ends = offsets[np.searchsorted(offsets, boundaries[:-1], "right")]
    first = np.flatnonzero(boundaries[:-1] + min_bytes <= text_ends)
    stop = np.searchsorted(boundaries, boundaries[first] + min_bytes)
    last_runs = np.flatnonzero(
        np.roll(is_run_start(text_ends[first]), -1)
        & (boundaries[stop] < text_ends[first])
    )
    stop = np.insert(
        stop, last_runs + 1, np.searchsorted(boundaries, text_ends[first[last_runs]])
    )
    first = np.insert(first, last_runs + 1, first[last_runs])
    powers = np.full(len(boundaries) - 1, HASH_BASE, np.uint64).cumprod().view(np.int64)
    inverse_powers = (
        np.full(len(boundaries) - 1, INVERSE_BASE, np.uint64).cumprod().view(np.int64)
    )

    def hash_runs(seed: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(hash_slices(data, boundaries, seed) * powers)
        return mix64((prefix_sums[stop] - prefix_sums[first]) * inverse_powers[first])

    return ChunkRuns(first, stop, [hash_runs(0), hash_runs(1) >> 31])


def _seen_in_earlier_block(
    blocks: np.ndarray, *digests: np.ndarray
) -> list[np.ndarray]:
    seen = np.ones_like(blocks)
    seen[group_rows(digests)[0]] = 0
    return [seen]


def _remove_chunk_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
    first: np.ndarray,
    stop: np.ndarray,
) -> dict:
    """Remove the given chunk runs and return the result columns. The runs must be in ascending order."""
    n_texts = len(offsets) - 1
    text_indices = np.searchsorted(offsets, boundaries[first], "right") - 1
    is_span_start = is_run_start(text_indices) | (first > np.append(0, stop)[:-1])
    first, stop, text_indices = (
        first[is_span_start],
        stop[np.roll(is_span_start, -1)],
        text_indices[is_span_start],
    )
    starts, ends = _snap_to_word_boundaries(
        data, offsets, boundaries[first], 1
    ), _snap_to_word_boundaries(data, offsets, boundaries[stop], -1)
    first, stop, text_indices, starts, ends = (
        column[starts < ends] for column in (first, stop, text_indices, starts, ends)
    )
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_removed_bytes = sum_by_group(text_indices, ends - starts, n_texts)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    return {
        "text": from_byte_buffer(
            data[keep_mask], offsets - lengths_to_offsets(n_removed_bytes), pa.string()
        ),
        "n_chunks": np.diff(np.searchsorted(boundaries, offsets)),
        "n_removed_chunks": sum_by_group(text_indices, stop - first, n_texts),
        "n_removed_bytes": n_removed_bytes,
        "removed": to_list_array(
            spans, np.searchsorted(text_indices, np.arange(n_texts + 1))
        ),
    }


def _snap_to_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, edges: np.ndarray, direction: int
) -> np.ndarray:
    """Move each edge in ``direction`` to the nearest word start or text boundary, else to a UTF-8 character start."""
    candidates = np.clip(
        edges[:, None] + direction * np.arange(MAX_BOUNDARY_SHIFT), 0, len(data)
    )
    current_bytes = data.take(candidates, mode="clip")
    previous_bytes = data.take(candidates - 1, mode="clip")
    is_word_boundary = (previous_bytes <= SPACE_BYTE) | (
        offsets[np.searchsorted(offsets, candidates)] == candidates
    )
    priority = np.where(is_word_boundary, 2, (current_bytes & 0xC0) != 0x80)
    return candidates[np.arange(len(edges)), priority.argmax(axis=1)]
