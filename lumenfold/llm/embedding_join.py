"""Exact near-duplicate detection for vectors using an epsilon grid order join (Boehm et al., 2001).

Unit vectors with a cosine similarity of at least ``t`` are within ``epsilon = sqrt(2 - 2t)`` of each other, as are
their projections. Vectors are sorted by their cell in a grid of that width over the leading principal components.
Two intervals of this sequence are then joined by recursive splitting, and a pair is pruned as soon as its bounding
boxes are more than epsilon apart. Spark joins handle this down to the block level, and each task continues within a
pair of blocks. Blocks are written once and read by the tasks that need them, so the vectors are not shuffled per pair.

Pruning effectiveness depends on the data: it is high when a few dimensions hold most of the variance, and negligible
for isotropic, high-dimensional vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    sequence,
    shiftleft,
    shiftright,
    size,
)

from lumenfold.functions.sql import exprs
from lumenfold.llm.arrays import to_list_array
from lumenfold.llm.blocks import open_block, write_blocks, load_block_contents
from lumenfold.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    digest_group_node,
    assign_component_ids,
)
from lumenfold.llm.staging import (
    ROW_POSITION_EXPRS,
    ScratchSpace,
    sort_globally,
    with_global_offset,
)
from lumenfold.llm.text import ddl_to_arrow_schema, prepare_workers
from lumenfold.operators.distribution import lookup_join

IS_VALID_EMBEDDING_SQL = "exists(embedding, x -> x != 0) AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
DIGEST_SQL = (
    f"if({IS_VALID_EMBEDDING_SQL}, unhex(md5(string(embedding))), NULL) AS digest"
)

# Each Spark join step splits an interval into 2 ** BITS_PER_STEP subintervals.
BITS_PER_STEP = 4
# Prevents rounding errors in the projections from pruning a pair that is exactly at the threshold.
DISTANCE_TOLERANCE = 1e-6
PAIRS_PER_TASK = 64


@dataclass(frozen=True)
class GridSettings:
    """Vectors are linked if their cosine similarity is at least ``threshold``. Other settings only affect performance."""

    threshold: float = 0.95
    n_axes: int = 8
    block_rows: int = 8_192
    leaf_rows: int = 512

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the cosine threshold must be above 0 and at most 1")

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + DISTANCE_TOLERANCE


def embedding_join(
    vectors: DataFrame, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Find near duplicates and return ``vec_id, n_links, component_id, kept`` for every ``vec_id, embedding`` row.

    Cosine similarity is computed in double precision between vectors of the same dimension. A vector that is null,
    empty or all zeros, or has a null or non-finite element, is never linked. ``n_links`` counts the other directly
    linked rows, including exact duplicates. ``component_id`` is the minimum id in the row's connected component, and
    is null only if every id in that component is null. ``kept`` is true if it equals the row's own id.
    """
    with_digest = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", DIGEST_SQL
    )
    with ScratchSpace(vectors.sparkSession, "grid-join") as scratch:
        group_aggs = exprs("count(*) AS copies", "first(embedding) AS embedding")
        groups = scratch.stage(
            with_digest.filter(IS_VALID_EMBEDDING_SQL)
            .groupBy("digest")
            .agg(digest_group_node("vec_id"), *group_aggs)
        )
        sorted_df, n_blocks = _sort_by_grid_order(groups, settings, scratch)
        pairs = _find_candidate_block_pairs(sorted_df, n_blocks, settings, scratch)
        _, block_files = write_blocks(
            sorted_df.repartitionById(max(n_blocks, 1), col("block").cast("int")),
            scratch,
        )
        labels = assign_component_ids(
            groups, _search_block_pairs(pairs, block_files, settings), scratch
        )
    labelled = lookup_join(
        with_digest.drop("embedding"), labels, "digest", ["vec_id"], "left"
    )
    return labelled.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "if(leads IS NULL, vec_id, component_id) AS component_id",
    ).withColumn("kept", expr("vec_id <=> component_id"))


def compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the unit vectors as orthonormal columns, in the most common dimension.

    All vectors are used, without sampling. Only one second-moment matrix is collected to the driver, and its size
    depends only on that dimension.
    """
    dim_counts = vectors.groupBy(size("embedding").alias("width")).count()
    most_common = dim_counts.orderBy(desc("count"), "width").first()
    if most_common is None:
        return np.zeros((1, n_axes))
    dim = most_common.width

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), normalize_embeddings(batch["embedding"], dim)]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "moment": moments.ravel()}
        )

    prepare_workers(vectors)
    partial_moments = vectors.select("embedding").mapInArrow(
        accumulate_moments, "entry long, moment double"
    )
    totals = (
        partial_moments.groupBy("entry")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("entry")
    )
    moments = totals["moment"].to_numpy().reshape(dim + 1, dim + 1)
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    leading_axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(leading_axes, [(0, 0), (0, n_axes - leading_axes.shape[1])])


def normalize_embeddings(embeddings: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize valid embeddings, then truncate or zero-pad them to ``dim``, which never increases a distance."""
    lengths = embeddings.value_lengths().to_numpy()
    normalized = np.zeros((len(embeddings), dim))
    for length in np.unique(lengths):
        values = (
            embeddings.filter(lengths == length)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
        np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1], out=values
        )
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        normalized[lengths == length, :length] = values[:, :dim]
    return normalized


def find_candidate_intervals(
    points: np.ndarray, left: range, right: range, leaf_rows: int
) -> Iterator[tuple[range, range]]:
    """Yield each pair of leaf-sized subintervals whose bounding boxes are at most 1 apart, exactly once.

    ``left`` and ``right`` must be equal or disjoint.
    """
    if not (left and right):
        return
    left_points = points[left.start : left.stop]
    right_points = points[right.start : right.stop]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if np.square(np.maximum(gaps, 0)).sum() > 1:
        return
    if max(len(left), len(right)) <= leaf_rows:
        yield left, right
        return
    shorter, longer = sorted([left, right], key=len)
    head = longer[: len(longer) // 2]
    tail = longer[len(longer) // 2 :]
    for pair in (
        [(head, head), (head, tail), (tail, tail)]
        if left == right
        else [(head, shorter), (tail, shorter)]
    ):
        yield from find_candidate_intervals(points, *pair, leaf_rows)


def _sort_by_grid_order(
    groups: DataFrame, settings: GridSettings, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the duplicate groups with their ``point``, sort position (``place``) and ``block``, and the block count.

    Points are in units of epsilon. The first coordinate is twice the vector's dimension, so vectors of different
    dimensions are never candidates.
    """
    axes = compute_principal_axes(groups, settings.n_axes) / settings.epsilon

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = np.column_stack(
            [
                2.0 * embeddings.value_lengths().to_numpy(),
                normalize_embeddings(embeddings, len(axes)) @ axes,
            ]
        )
        return to_list_array(
            points.ravel(), np.arange(len(points) + 1) * points.shape[1]
        )

    points = groups.select(
        "node", "copies", "embedding", project("embedding").alias("point")
    )
    cell_exprs = exprs(
        *(f"floor(point[{axis}])" for axis in range(settings.n_axes + 1))
    )
    sorted_df, n_rows = with_global_offset(
        scratch.stage(
            sort_globally(points, *cell_exprs, "node").selectExpr(
                "*", *ROW_POSITION_EXPRS
            )
        )
    )
    with_blocks = sorted_df.withColumn(
        "block", expr(f"place div {settings.block_rows}")
    )
    return with_blocks, math.ceil(n_rows / settings.block_rows)


def _find_candidate_block_pairs(
    sorted_df: DataFrame, n_blocks: int, settings: GridSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return the block pairs ``low <= high`` that may contain a link, using top-down bounding box pruning."""
    axes = range(settings.n_axes + 1)
    bbox_aggs = exprs(
        f"array({', '.join(f'min(lower[{axis}])' for axis in axes)}) AS lower",
        f"array({', '.join(f'max(upper[{axis}])' for axis in axes)}) AS upper",
    )
    block_bboxes = scratch.stage(
        sorted_df.selectExpr("block", "point AS lower", "point AS upper")
        .groupBy("block")
        .agg(*bbox_aggs)
    )
    gaps = (
        f"greatest(0, lower[{axis}] - other_upper[{axis}], other_lower[{axis}] - upper[{axis}])"
        for axis in axes
    )
    within_epsilon_sql = " + ".join(f"pow({gap}, 2)" for gap in gaps) + " <= 1"
    pairs = sorted_df.sparkSession.sql("SELECT 0L AS low, 0L AS high")
    for shift in reversed(range(0, max(n_blocks - 1, 1).bit_length(), BITS_PER_STEP)):
        intervals = block_bboxes.groupBy(shiftright("block", shift)).agg(*bbox_aggs)
        for side in ("low", "high"):
            first_child = shiftleft(side, BITS_PER_STEP)
            pairs = pairs.withColumn(
                side,
                explode(sequence(first_child, first_child + (1 << BITS_PER_STEP) - 1)),
            )
        pairs = pairs.filter("low <= high").join(
            intervals.toDF("low", "lower", "upper"), "low"
        )
        pairs = pairs.join(intervals.toDF("high", "other_lower", "other_upper"), "high")
        pairs = scratch.stage(pairs.filter(within_epsilon_sql).select("low", "high"))
    return pairs


def _search_block_pairs(
    pairs: DataFrame, block_files: DataFrame, settings: GridSettings
) -> DataFrame:
    output_schema = ddl_to_arrow_schema(LINK_SUMMARY_SCHEMA)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_same_block, first, second in zip(
                batch["is_one"].to_pylist(), batch["first"], batch["second"]
            ):
                table = pa.concat_tables(
                    map(open_block, [first] if is_same_block else [first, second])
                )
                yield from _search(table, settings).cast(output_schema).to_batches()

    with_paths = pairs.join(block_files.withColumnRenamed("part", "low"), "low")
    with_paths = with_paths.join(
        block_files.selectExpr("part AS high", "path AS other_path"), "high"
    )
    n_tasks = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        pairs.count() // PAIRS_PER_TASK,
    )
    repartitioned = with_paths.withColumn(
        "is_one", col("low") == col("high")
    ).repartition(n_tasks)
    return load_block_contents(
        repartitioned, first="path", second="other_path"
    ).mapInArrow(search_partition, LINK_SUMMARY_SCHEMA)


def _search(table: pa.Table, settings: GridSettings) -> pa.Table:
    """Find the links within one block or between two blocks, and return their link summaries."""
    table = table.sort_by("place")
    accumulator = LinkAccumulator(table)
    embeddings = table["embedding"].combine_chunks()
    block_ids = table["block"].to_numpy()
    points = (
        table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    dims, starts, counts = np.unique(
        embeddings.value_lengths().to_numpy(), return_index=True, return_counts=True
    )
    for dim, start, n_rows in zip(dims, starts, counts):
        unit_vectors = normalize_embeddings(embeddings.slice(start, n_rows), dim)
        row_slice = slice(start, start + n_rows)
        low_range = range(np.searchsorted(block_ids[row_slice], block_ids[0], "right"))
        high_range = range(np.searchsorted(block_ids[row_slice], block_ids[-1]), n_rows)
        for left, right in find_candidate_intervals(
            points[row_slice], low_range, high_range, settings.leaf_rows
        ):
            is_linked = (
                unit_vectors[left.start : left.stop]
                @ unit_vectors[right.start : right.stop].T
                >= settings.threshold
            )
            left_indices, right_indices = np.divmod(
                np.flatnonzero(np.triu(is_linked, 1) if left == right else is_linked),
                len(right),
            )
            accumulator.add(
                start + left.start + left_indices, start + right.start + right_indices
            )
    return accumulator.rows()
