"""Hard negative mining for contrastive training: triplets of an anchor, a positive, and a high-scoring negative.

Vectors are quantised and scored by exact integer inner products (see ``residues``), so results are independent of
partitioning and hardware. A negative must score within a window below its positive. This excludes both easy negatives
and those so close to the anchor that they are probably mislabelled.

The search is a blocked brute-force comparison of every anchor with every row. Each task loads one anchor block and
scans a stripe of row blocks, keeping a running top-k per score window. A window function then merges the results of
all stripes. The search runs twice: first for the positives, which define the score windows, then for the negatives.
Vectors are shuffled once and never broadcast.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from lumenfold.llm.blocks import open_block, write_blocks, load_block_contents
from lumenfold.llm.residues import ResidueMatrix, exact_inner_products
from lumenfold.llm.staging import ScratchSpace, stage
from lumenfold.llm.vectors import IS_FINITE_SQL, to_matrix
from lumenfold.operators.ranking import top_k_per_group

LOWEST, HIGHEST = -(2**63) + 1, 2**63 - 1
MATCHES_SCHEMA = "anchor long, anchor_id long, window long, positive_id long, positive_score long, vec_id long, score long"
# Score window for the positive search: same schema as the negative windows, but accepts every score.
UNBOUNDED_WINDOW_SQL = f"array(struct({LOWEST}L AS low, {HIGHEST}L AS high, 0L AS positive_id, 0L AS positive_score))"

BLOCKS_PER_STRIPE = 64
# Chunks are sized so that their score matrix fits in a core's cache. The first row chunks are smaller, because
# nearly all of their rows enter the running top-k.
CHUNK_ANCHORS = 128
CHUNK_ROWS = 1_024
FIRST_CHUNK_ROWS = 32


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    Each component ``x`` is quantised to ``floor(scale * x)``. ``window`` is an inclusive range, in percent of the
    positive's score. ``block_values`` is the approximate number of components per block and does not affect results.
    """

    scale: float = 256
    n_positives: int = 5
    n_negatives: int = 3
    window: tuple[int, int] = (50, 95)
    block_values: int = 1 << 20

    def __post_init__(self):
        if (
            min(self.n_positives, self.n_negatives, self.block_values) < 1
            or not self.scale > 0
        ):
            raise ValueError(
                "the scale, the block size and the numbers of positives and negatives must be positive"
            )
        if not 0 <= self.window[0] <= self.window[1] <= 100:
            raise ValueError(
                "the window must lie between 0 and 100 percent, its lower end first"
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine training triplets from rows of ``vec_id, embedding, label``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Candidates are ordered by descending score, with ties broken by the smaller id. An anchor's positives are the top
    other rows with the same label. For each positive, the top rows with a different label and a score inside the
    window are ranked from 1. A positive whose score is below zero has an empty window.

    Rows are skipped if the id, label or vector is null, or if any component is null or not finite. Only vectors of
    the same dimension are compared. Rows are not deduplicated, so a duplicate is a positive of its own copy. Other
    columns are read only by ``is_anchor``. The result is empty if there are no anchors. The job fails if scores could
    overflow 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", "label", is_anchor.alias("is_anchor"))
    rows = rows.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {IS_FINITE_SQL}")
    rows = rows.withColumns(
        {"vec_id": expr("bigint(vec_id)"), "label": expr("string(label)")}
    )
    n_rows, n_anchors, avg_width = rows.selectExpr(
        "count(*)", "count_if(is_anchor)", "avg(size(embedding))"
    ).first()
    rows_per_block = math.ceil(settings.block_values / max(avg_width or 0, 8))
    n_anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
    min_stripes = math.ceil(spark.sparkContext.defaultParallelism / n_anchor_blocks)
    n_stripes = max(
        math.ceil(n_rows / (rows_per_block * BLOCKS_PER_STRIPE)), min_stripes
    )

    with ScratchSpace(spark, "hard-negatives") as scratch:
        indexed_rows = rows.repartition(n_stripes).withColumn(
            "row", monotonically_increasing_id()
        )
        staged_rows, row_files = write_blocks(indexed_rows, scratch, rows_per_block)
        anchors = staged_rows.filter("is_anchor")

        def find_top_k(
            windowed_anchors: DataFrame, k: int, same_label: bool
        ) -> DataFrame:
            _, anchor_files = write_blocks(
                windowed_anchors.repartition(n_anchor_blocks), scratch
            )
            search = _TopKSearch(k, same_label, settings.scale)
            matches = _build_search_tasks(
                anchor_files, n_anchor_blocks, row_files, n_stripes
            ).mapInArrow(search.run, MATCHES_SCHEMA)
            return top_k_per_group(
                matches, k, ["anchor", "window"], "score DESC, vec_id"
            )

        positives = find_top_k(
            anchors.withColumn("windows", expr(UNBOUNDED_WINDOW_SQL)),
            settings.n_positives,
            True,
        )
        windowed_anchors = anchors.join(
            _windows(positives, settings).hint("merge"), "row"
        )
        triplets = find_top_k(windowed_anchors, settings.n_negatives, False).selectExpr(
            "anchor_id",
            "positive_id",
            "int(ranking) AS rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return stage(triplets, "triplets")


def _windows(positives: DataFrame, settings: MiningSettings) -> DataFrame:
    """Collect a short list of windows per anchor ``row``: each positive, with the score bounds for its negatives."""
    low, high = (
        f"CAST(score AS DECIMAL(19, 0)) * {percent} / 100"
        for percent in settings.window
    )
    bounds = f"bigint(ceil({low})) AS low, bigint(floor({high})) AS high"
    window = f"struct({bounds}, vec_id AS positive_id, score AS positive_score)"
    return positives.groupBy(col("anchor").alias("row")).agg(
        expr(f"sort_array(collect_list({window})) AS windows")
    )


def _build_search_tasks(
    anchor_files: DataFrame, n_anchor_blocks: int, row_files: DataFrame, n_stripes: int
) -> DataFrame:
    """Build one partition per (anchor block, stripe) pair, with the anchor block ahead of the stripe's row blocks."""
    n_tasks = n_anchor_blocks * n_stripes
    anchor_tasks_sql = (
        f"explode(sequence(part * {n_stripes}, (part + 1) * {n_stripes} - 1)) AS task"
    )
    row_tasks_sql = f"explode(sequence(part, {n_tasks - 1}, {n_stripes})) AS task"
    task_files = anchor_files.selectExpr("*", anchor_tasks_sql, "true AS holds_anchors")
    task_files = task_files.union(row_files.selectExpr("*", row_tasks_sql, "false"))
    sorted_files = task_files.repartitionById(n_tasks, "task").sortWithinPartitions(
        "task", desc("holds_anchors")
    )
    return load_block_contents(sorted_files.drop("part"), content="path")


@dataclass(frozen=True)
class _TopKSearch:
    """Per-task search for a stripe's top ``k`` rows in each window, with either the anchor's label or another one."""

    k: int
    same_label: bool
    scale: float

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(batch["task"], batch["holds_anchors"], batch["content"])
        )
        for _, task_records in itertools.groupby(
            records, key=lambda record: record[0].as_py()
        ):
            buffers = {}
            for _, is_anchor_block, content in task_records:
                for width, block in _group_by_dimension(open_block(content)):
                    if is_anchor_block.as_py():
                        buffers[width] = _TopKBuffer(block, width, self)
                    elif width in buffers:
                        buffers[width].scan(block)
            for buffer in buffers.values():
                yield from buffer.matches().to_batches(10_000)

    def quantise(self, block: pa.Table, width: int) -> ResidueMatrix:
        values = np.floor(
            self.scale
            * to_matrix(block["embedding"].combine_chunks(), width).astype(np.float64)
        )
        if np.abs(values).max(initial=0) >= 2**63:
            raise OverflowError(
                "a quantised component does not fit 64 bits; use a smaller scale"
            )
        return ResidueMatrix(values.astype(np.int64))


class _TopKBuffer:
    """Running top-k ``scores`` and ``ids`` for anchors of one dimension, indexed by anchor, window and rank."""

    def __init__(self, anchors: pa.Table, width: int, search: _TopKSearch):
        self.search, self.width = search, width
        self.labels = anchors["label"].unique()
        self.anchors, self.codes = self._by_label(anchors)
        self.numbers, self.vectors = self.anchors["row"].to_numpy(), search.quantise(
            self.anchors, width
        )
        window_lists = self.anchors["windows"].combine_chunks()
        self.windows = window_lists.flatten()
        window_counts = window_lists.value_lengths().to_numpy()
        self.exists = np.arange(window_counts.max()) < window_counts[:, None]
        self.low, self.high = np.full(self.exists.shape, HIGHEST), np.full(
            self.exists.shape, LOWEST
        )
        self.low[self.exists], self.high[self.exists] = (
            self.windows.field(bound).to_numpy() for bound in ("low", "high")
        )
        self.scores = np.full((*self.exists.shape, search.k), LOWEST)
        self.ids = np.full(self.scores.shape, HIGHEST)

    def scan(self, block: pa.Table) -> None:
        block, codes = self._by_label(block)
        vectors = self.search.quantise(block, self.width)
        row_numbers = block["row"].to_numpy()
        ids = block["vec_id"].to_numpy()
        for anchor_slice, row_slice in self._chunks(codes):
            scores = exact_inner_products(
                self.vectors, anchor_slice, vectors, row_slice
            )
            min_scores = np.maximum(
                self.low[anchor_slice], self.scores[anchor_slice, :, -1]
            ).min(axis=1, keepdims=True)
            anchor_idx, row_idx = np.nonzero(
                (scores >= min_scores)
                & (scores <= self.high[anchor_slice].max(axis=1, keepdims=True))
            )
            scores = scores[anchor_idx, row_idx]
            anchor_idx = anchor_idx + anchor_slice.start
            row_idx = row_idx + row_slice.start
            is_eligible = (
                self.codes[anchor_idx] == codes[row_idx]
            ) == self.search.same_label
            is_eligible &= self.numbers[anchor_idx] != row_numbers[row_idx]
            self._offer(
                anchor_idx[is_eligible], scores[is_eligible], ids[row_idx[is_eligible]]
            )

    def matches(self) -> pa.Table:
        anchor_idx, window_idx = np.nonzero(self.exists)
        scores = self.scores[self.exists]
        ids = self.ids[self.exists]
        filled_idx, rank = np.nonzero(scores > LOWEST)
        anchors = self.anchors.select(["row", "vec_id"]).take(anchor_idx[filled_idx])
        positives = self.windows.take(filled_idx)
        columns = {
            "anchor": anchors["row"],
            "anchor_id": anchors["vec_id"],
            "window": window_idx[filled_idx],
        }
        columns |= {
            name: positives.field(name) for name in ("positive_id", "positive_score")
        }
        return pa.table(
            columns
            | {"vec_id": ids[filled_idx, rank], "score": scores[filled_idx, rank]}
        )

    def _by_label(self, block: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Return the rows sorted by label code, along with the codes. Labels that no anchor has are encoded as -1."""
        codes = pc.index_in(block["label"], self.labels).fill_null(-1).to_numpy()
        order = np.argsort(codes, kind="stable")
        return block.take(order), codes[order]

    def _chunks(self, codes: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Yield the anchor and row slices to multiply. The positive search only scans rows with the anchors' labels."""
        for anchor_start in range(0, len(self.codes), CHUNK_ANCHORS):
            anchor_slice = slice(anchor_start, anchor_start + CHUNK_ANCHORS)
            start = 0
            stop = len(codes)
            step = FIRST_CHUNK_ROWS
            if self.search.same_label:
                start, stop = np.searchsorted(
                    codes, [self.codes[anchor_start], self.codes[anchor_slice][-1] + 1]
                )
            while start < stop:
                yield anchor_slice, slice(start, min(start + step, stop))
                start = start + step
                step = min(2 * step, CHUNK_ROWS)

    def _offer(
        self, anchor_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Insert each candidate into those of its anchor's windows where it is in range and outranks the k-th entry."""
        k = self.search.k
        new_scores = scores[:, None]
        kth_scores = self.scores[anchor_idx, :, -1]
        outranks_kth = (new_scores > kth_scores) | (new_scores == kth_scores) & (
            ids[:, None] < self.ids[anchor_idx, :, -1]
        )
        candidate_idx, window_idx = np.nonzero(
            outranks_kth
            & (new_scores >= self.low[anchor_idx])
            & (new_scores <= self.high[anchor_idx])
        )
        list_idx = anchor_idx[candidate_idx] * self.exists.shape[1] + window_idx
        updated_idx = np.unique(list_idx)
        all_scores = self.scores.reshape(-1, k)
        all_ids = self.ids.reshape(-1, k)
        list_idx = np.concatenate([updated_idx.repeat(k), list_idx])
        scores = np.concatenate(
            [all_scores[updated_idx].ravel(), scores[candidate_idx]]
        )
        ids = np.concatenate([all_ids[updated_idx].ravel(), ids[candidate_idx]])
        order = np.lexsort((ids, -scores, list_idx))
        top_k_idx = order[
            np.searchsorted(list_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        all_scores[updated_idx], all_ids[updated_idx] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


def _group_by_dimension(block: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    widths = pc.list_value_length(block["embedding"]).to_numpy()
    return (
        (width, block.filter(widths == width)) for width in np.unique(widths).tolist()
    )
