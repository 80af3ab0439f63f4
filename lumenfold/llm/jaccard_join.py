"""Exact Jaccard similarity self-join of documents over word shingles, using count-vector R-trees.

A single tree over the whole corpus would not fit in a task, and its upper bounding boxes would prune nothing. The
shingle sets are therefore assigned to *cells* (blocking keys) such that any two similar sets share a cell, and each
cell is searched with its own trees.

1. Compute each shingle's document frequency and the first document that contains it.
2. Apply prefix filtering: two similar sets share one of their rarest shingles, so a set is assigned to the cells keyed
   by those shingles' first documents. Boilerplate is too frequent to generate candidates, and a cluster of
   near-duplicates lands in only a few cells.
3. Collapse identical sets into one equivalence class, along with templated documents that differ only in shingles
   unique to them. Split large cells into slices; each task processes a *tile* of one or two slices.
4. In each task, hash tokens into groups, index the count vectors as points, prune pairs using the sum of element-wise
   minima, and verify the remaining candidates. Tasks return link counts and a spanning forest, never the pairs.
5. Counting links requires comparing every pair of slices in a cell. Finding only the connected components does not: a
   large cell is sliced in two independent ways, and the links within slices connect most of it. Only the sets still
   outside its largest component are then compared with the rest. A large cluster of near-duplicates thus takes linear
   work, without missing any link that would merge two components.

Shingles are compared by 63-bit hashes.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr

from lumenfold.functions.sql import exprs
from lumenfold.llm import parcels
from lumenfold.llm.arrays import (
    group_rows,
    sum_by_group,
    lengths_to_offsets,
    lengths_to_segment_ids,
    is_run_start,
    hash_windows,
)
from lumenfold.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    digest_group_node,
    connected_components,
    assign_component_ids,
)
from lumenfold.llm.count_tree import CountTree, TokenSets, is_similar
from lumenfold.llm.parcels import ShardLookup, Records, TaskLimits
from lumenfold.llm.staging import ScratchSpace, stage
from lumenfold.llm.text import to_byte_buffer, hash_strings, tokenize_on_whitespace
from lumenfold.llm.verdicts import TEXT_KEY_SQL, join_verdicts
from lumenfold.operators.distribution import lookup_join

BYTES_PER_WORD = 6
# Document frequencies are keyed by the top 48 bits of the shingle hash. A collision can only add a candidate.
FINGERPRINT_SHIFT = 15

SHINGLE_SETS_SCHEMA = "doc_id long, text_key long, n_shingles long, digest binary, cells array<long>, shared binary"


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join.

    Two documents are linked if ``100 * intersection >= percent * union`` for their sets of ``width``-word shingles.

    The other settings do not affect results. ``n_groups`` is the dimension of the count vectors, and ``slice_sets``
    and ``slice_shingles`` are soft limits on the number of sets and shingles in each slice of a cell.
    """

    width: int = 5
    percent: int = 75
    n_groups: int = 128
    slice_sets: int = 1_000
    slice_shingles: int = 500_000
    sizing: TaskLimits = TaskLimits()

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )


def jaccard_join(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    *,
    count_links: bool = True,
) -> DataFrame:
    """Assign each row of ``doc_id, text`` to a connected component of similar documents.

    Returns ``doc_id, n_shingles, component_id``, plus ``n_links`` if ``count_links`` is set.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width yields a single
    shingle, and long texts are never truncated. A text that is null or has no words has no shingles and no links.
    ``n_links`` is the number of other rows linked directly, including duplicates of the row; computing it is quadratic
    in the size of a cluster of distinct near-duplicates. ``component_id`` is the smallest id in the row's component,
    including its own, and is null only if all of those ids are null.
    """
    linked_docs = _link_similar_documents(documents, settings, count_links).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return linked_docs if count_links else linked_docs.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one row with the smallest id per connected component. Unlinked rows and all columns are preserved."""
    linked_docs = _link_similar_documents(
        documents, settings, count_links=False
    ).filter("n_links > 0")
    keys = linked_docs.selectExpr(
        "doc_id", "text_key", "digest", "leads AND doc_id <=> component_id AS leads"
    ).distinct()
    keep_sql = (
        "leads AND text_key = min(text_key) OVER (PARTITION BY doc_id, digest) AS stays"
    )
    flagged_docs = join_verdicts(
        documents, stage(keys.selectExpr("doc_id", "text_key", keep_sql), "near-copies")
    )
    # Rows with the same id and text as the retained row may still differ in other columns.
    representatives = (
        flagged_docs.filter("stays")
        .groupBy("doc_id", "text_key")
        .agg(expr("min_by(row, to_json(row)) AS row"))
    )
    return (
        flagged_docs.filter("stays IS NULL")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes concatenated into one array, and the size of each set."""
    words = tokenize_on_whitespace(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = hash_windows(
        np.insert(hash_strings(words.values), np.repeat(words.offsets[1:], padding), 0),
        width,
    )
    offsets = lengths_to_offsets(words.counts + padding).tolist()
    sorted_hashes = [
        np.sort(hashes[start : max(stop - width + 1, start)])
        for start, stop in zip(offsets, offsets[1:])
    ]
    shingles = np.concatenate(sorted_hashes)
    doc_idx = lengths_to_segment_ids([len(part) for part in sorted_hashes])
    is_distinct = is_run_start(shingles) | is_run_start(doc_idx)
    return shingles[is_distinct], np.bincount(
        doc_idx[is_distinct], minlength=len(texts)
    )


def _link_similar_documents(
    documents: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Label documents by component. Without ``count_links``, ``n_links`` only indicates whether a row has any links."""
    with ScratchSpace(documents.sparkSession, "jaccard") as scratch:
        sets = _build_shingle_sets(documents, settings, scratch)
        members = stage(sets.drop("cells", "shared"), "shingle-sets")
        first_aggs = exprs(
            *(f"first({name}) AS {name}" for name in ("n_shingles", "cells", "shared"))
        )
        grouped = sets.filter("cells IS NOT NULL").groupBy("digest")
        classes = scratch.stage(
            grouped.agg(
                digest_group_node("doc_id"), count("*").alias("copies"), *first_aggs
            )
        )
        cell_members = _explode_shared_cells(classes, settings, scratch)

        def search(tiles: DataFrame) -> DataFrame:
            return _search_tiles(classes, tiles, settings)

        link_summaries = (
            search(_expand_slice_pairs(cell_members))
            if count_links
            else _find_spanning_links(cell_members, search, scratch)
        )
        labels = assign_component_ids(classes, link_summaries, scratch)
    labelled = lookup_join(members, labels, "digest", ["doc_id"], "left")
    component_id = expr("if(leads IS NULL, doc_id, component_id)")
    return labelled.withColumns(
        {"component_id": component_id, "n_links": expr("coalesce(n_links, 0)")}
    )


def _build_shingle_sets(
    documents: DataFrame, settings: JaccardSettings, scratch: ScratchSpace
) -> DataFrame:
    """Stage one ``SHINGLE_SETS_SCHEMA`` row per document. ``cells`` and ``shared`` are null if it cannot be linked."""

    def pack_block(rows: pa.RecordBatch) -> dict:
        return {
            "rows": parcels.pack_rows(rows),
            "n_records": rows.nbytes // BYTES_PER_WORD,
        }

    def build_requests(block: dict) -> Records:
        shingles, sizes = shingle_sets(
            parcels.unpack_rows(block["rows"])["text"], settings.width
        )
        first_idx, groups = group_rows([shingles >> FINGERPRINT_SHIFT])
        return [shingles[first_idx] >> FINGERPRINT_SHIFT], [
            np.bincount(groups),
            lengths_to_segment_ids(sizes)[first_idx],
        ]

    def build_set_rows(block: dict, responses: pa.Table) -> dict:
        rows = parcels.unpack_rows(block["rows"])
        shingles, sizes = shingle_sets(rows["text"], settings.width)
        first_idx, groups = group_rows([shingles >> FINGERPRINT_SHIFT])
        n_other_docs, first_block, first_row = lookup.replies(
            responses, [shingles[first_idx] >> FINGERPRINT_SHIFT]
        )
        cell_columns = _assign_cells(
            shingles,
            sizes,
            n_other_docs[groups],
            ((first_block << 32) | first_row)[groups],
            settings,
        )
        return {
            "doc_id": rows["doc_id"],
            "text_key": rows["text_key"],
            "n_shingles": sizes,
            **cell_columns,
        }

    with ScratchSpace(documents.sparkSession, "jaccard-blocks") as block_scratch:
        source = documents.selectExpr("bigint(doc_id) AS doc_id", TEXT_KEY_SQL, "text")
        blocks, n_shards = parcels.write_document_blocks(
            source, pack_block, "rows binary", block_scratch, settings.sizing
        )
        lookup = ShardLookup(
            blocks.n_numbers,
            n_shards,
            n_asked=3,
            n_replied=3,
            fan_out=settings.sizing.fan_out,
        )
        responses = block_scratch.stage(
            lookup.ask(blocks, build_requests, _count_shingle_matches)
        )
        return scratch.stage(
            parcels.cogroup_blocks(
                blocks.frame, responses, build_set_rows, SHINGLE_SETS_SCHEMA
            )
        )


def _count_shingle_matches(
    blocks: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, rows: np.ndarray
) -> list[np.ndarray]:
    """For each request, count the other documents with the shingle and, if any, locate its first block and row."""
    first_idx, groups = group_rows([fingerprints])
    n_other_docs = sum_by_group(groups, counts, len(first_idx))[groups] - 1
    first_doc_idx = first_idx[groups]
    return [
        n_other_docs,
        blocks[first_doc_idx] * (n_other_docs > 0),
        rows[first_doc_idx] * (n_other_docs > 0),
    ]


def _assign_cells(
    shingles: np.ndarray,
    sizes: np.ndarray,
    n_other_docs: np.ndarray,
    first_docs: np.ndarray,
    settings: JaccardSettings,
) -> dict:
    columns = {"digest": [], "cells": [], "shared": []}
    offsets = lengths_to_offsets(sizes).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        size = stop - start
        shared_idx = start + np.flatnonzero(n_other_docs[start:stop])
        # Prefix filter: a similar set shares at least min_overlap shingles, so they can't all be in the last min_overlap - 1.
        min_overlap = max(-(-settings.percent * size // 100), 1)
        cells = None
        if len(shared_idx) >= min_overlap:
            prefix_idx = shared_idx[
                np.lexsort([first_docs[shared_idx], n_other_docs[shared_idx]])
            ][: len(shared_idx) - min_overlap + 1]
            cells = sorted(set(first_docs[prefix_idx].tolist()))
        # Same-size sets that differ only in shingles unique to them are equally similar to every other set,
        # so they can share a digest if they also link to each other.
        signature = (
            shingles[shared_idx]
            if is_similar(len(shared_idx), size, size, settings.percent)
            else shingles[start:stop]
        )
        columns["digest"].append(
            hashlib.blake2b(signature, digest_size=16, salt=size.to_bytes(8)).digest()
        )
        columns["cells"].append(cells)
        columns["shared"].append(cells and shingles[shared_idx].tobytes())
    return columns


def _explode_shared_cells(
    classes: DataFrame, settings: JaccardSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per class ``node`` and ``cell`` it shares with other classes, with that cell's ``n_slices``."""
    cell_members = classes.selectExpr("node", "n_shingles", "explode(cells) AS cell")
    load_sql = f"greatest(count(*) / {settings.slice_sets}, sum(n_shingles) / {settings.slice_shingles})"
    cell_sizes = cell_members.groupBy("cell").agg(
        *exprs("count(*) AS n_sets", f"least(ceil({load_sql}), count(*)) AS n_slices")
    )
    shared_cells = scratch.stage(cell_sizes.filter("n_sets > 1").drop("n_sets"))
    return lookup_join(cell_members.drop("n_shingles"), shared_cells, "cell", ["node"])


def _expand_slice_pairs(
    cell_members: DataFrame,
    slice_sql: str = "pmod(node.tag, n_slices)",
    n_partners_sql: str = "n_slices",
) -> DataFrame:
    """Pair each row's ``slice`` with its cell's first ``n_partners_sql`` slices (default: all), as ``low <= high``."""
    pairs = cell_members.selectExpr(
        "node",
        "cell",
        f"{slice_sql} AS slice",
        f"explode(sequence(0, {n_partners_sql} - 1)) AS partner",
    )
    return pairs.selectExpr(
        "* EXCEPT (partner)",
        "least(slice, partner) AS low",
        "greatest(slice, partner) AS high",
    )


def _find_spanning_links(
    cell_members: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return link summaries covering enough links to span every connected component."""
    slicings_sql = (
        "array(pmod(node.tag, n_slices), n_slices + pmod(xxhash64(node.tag), n_slices))"
    )
    sliced = cell_members.selectExpr(
        "node",
        "cell",
        f"explode(slice({slicings_sql}, 1, int(least(n_slices, 2)))) AS slice",
    )
    intra_slice_links = scratch.stage(
        search(sliced.selectExpr("*", "slice AS low", "slice AS high"))
    )
    large_cell_members = cell_members.filter("n_slices > 1")
    if large_cell_members.isEmpty():
        return intra_slice_links

    with_roots = large_cell_members.join(
        connected_components(intra_slice_links.select("node", "root"), scratch),
        "node",
        "left",
    )
    with_roots = scratch.stage(with_roots.withColumn("root", coalesce("root", "node")))
    component_sizes = with_roots.groupBy("cell", "n_slices", "root").count()
    split_aggs = exprs(
        "max(struct(count, root)).root AS largest",
        "ceil(n_slices * max(count) / sum(count)) AS n_inner",
        "ceil(n_slices * (sum(count) - max(count)) / sum(count)) AS n_outer",
    )
    split_cells = scratch.stage(
        component_sizes.groupBy("cell", "n_slices")
        .agg(*split_aggs)
        .filter("n_outer > 0")
        .drop("n_slices")
    )
    # Slices outside the largest component are numbered first. Inner slices pair only with those, not with each other.
    slice_sql = (
        "if(root = largest, n_outer + pmod(node.tag, n_inner), pmod(node.tag, n_outer))"
    )
    tiles = _expand_slice_pairs(
        lookup_join(with_roots, split_cells, "cell", ["node"]),
        slice_sql,
        "n_outer + if(root = largest, 0, n_inner)",
    )
    return intra_slice_links.union(search(tiles))


def _search_tiles(
    classes: DataFrame, tiles: DataFrame, settings: JaccardSettings
) -> DataFrame:
    tile_sets = classes.join(tiles, "node").withColumn(
        "earlier_cells", expr("filter(cells, other -> other < cell)")
    )
    grouped = tile_sets.drop("digest", "cells").groupBy("cell", "low", "high")
    return grouped.applyInArrow(
        lambda tile: _search(tile, settings), LINK_SUMMARY_SCHEMA
    )


def _search(tile: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Find the links within one slice or between two. A pair that shares several cells counts only in the first."""
    accumulator = LinkAccumulator(tile)
    slices = tile["slice"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    slice_members = [
        np.flatnonzero(slices == slice_id)
        for slice_id in {tile["low"][0].as_py(), tile["high"][0].as_py()}
    ]
    if all(map(len, slice_members)):
        data, offsets = to_byte_buffer(tile["shared"].combine_chunks())
        sets = TokenSets(data.view(np.int64), np.diff(offsets) // 8)
        points = sets.count_vectors(settings.n_groups)
        trees = [CountTree(points, sizes, members) for members in slice_members]
        left, right = trees[0].candidates(trees[-1], settings.percent)
        earlier_cells = tile["earlier_cells"].combine_chunks()
        is_new = (
            TokenSets(
                earlier_cells.flatten().to_numpy(),
                earlier_cells.value_lengths().to_numpy(),
            ).overlaps(left, right)
            == 0
        )
        left, right = left[is_new], right[is_new]
        is_linked = is_similar(
            sets.overlaps(left, right), sizes[left], sizes[right], settings.percent
        )
        accumulator.add(left[is_linked], right[is_linked])
    return accumulator.rows()
