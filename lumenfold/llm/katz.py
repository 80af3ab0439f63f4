"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(w | h) = c*(h w) / c(h)           if h w was seen
             = alpha(h) * P(w | h')     if only h was seen; h' is h without its first word
             = P(w | h')                otherwise

    alpha(h) = (leftover(h) / c(h)) / (1 - covered(h) / c(h'))

``c*`` is the discounted count. ``leftover(h)`` is the count mass that discounting removes from the words seen after
``h``, and ``covered(h)`` is the sum of ``c*(h' w)`` over those words. Both are stored as fixed-point integers in units
of ``1 / FIXED_POINT_SCALE``, so sums are exact in any order and every distribution sums to one. If discounting removes
nothing, a pseudocount of one is added to ``c(h)`` and used as the leftover mass, so that no word has zero probability.
The leftover unigram mass is assigned to the unknown word.

N-grams are not pruned. There is one table per order, sharded by a hash of the whole n-gram, so frequent words and
contexts do not cause skew. N-grams are stored as columns of word ids, last word first.
"""

import functools
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lumenfold.llm import arrays, parcels, word_ids
from lumenfold.llm.arrays import Columns, find_row_indices, sum_by_group, sum_by_key
from lumenfold.llm.parcels import (
    BlockTable,
    ShardLookup,
    Records,
    ShuffleRoute,
    TaskLimits,
    pack_columns,
    unpack_columns,
)
from lumenfold.llm.staging import ScratchSpace, stage, write_table
from lumenfold.llm.word_ids import BOUNDARY, Stream, find_entries
from lumenfold.sources.storage import Folder, new_work_dir

FIXED_POINT_SCALE = 1 << 16
# Blocks are scored in this many passes to reduce the peak space used by lookup requests and responses.
SCORING_PASSES = 2

SHARDS_SCHEMA = "number long, entries binary"
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double, n_by_order array<long>"


@dataclass(frozen=True)
class KatzModel:
    """The storage location and global statistics of a fitted model.

    ``discounted[n - 1][r]`` is the fixed-point discounted count of an n-gram seen ``r`` times. Higher counts are not
    discounted. The table of order ``n`` has ``n_shards[n - 1]`` shards; the vocabulary has as many as the unigrams.
    """

    location: str
    n_shards: list[int]
    n_tokens: int
    n_words: int
    unigram_spare: int
    discounted: list[list[int]]

    @property
    def order(self) -> int:
        return len(self.discounted)

    @staticmethod
    def load(spark: SparkSession, location: str) -> "KatzModel":
        metadata = json.loads(spark.read.text(f"{location}/model.json").first().value)
        return KatzModel(**{**metadata, "location": location})

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(SHARDS_SCHEMA).parquet(f"{self.location}/{name}")

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        discounted = np.array(self.discounted[order - 1])
        return np.where(
            counts < len(discounted),
            discounted.take(counts, mode="clip"),
            counts * FIXED_POINT_SCALE,
        )


def good_turing_counts(count_of_counts: list[int], max_count: int) -> list[int]:
    """Return the fixed-point discounted counts for 0 to ``max_count``.

    ``count_of_counts[r]`` is the number of n-grams seen ``r`` times, for ``r`` up to ``max_count + 1``. A count is not
    discounted unless its estimate lies strictly between zero and the count itself, which can fail on sparse data.
    """
    discounted = [count * FIXED_POINT_SCALE for count in range(max_count + 1)]
    cutoff_mass = (max_count + 1) * count_of_counts[max_count + 1]
    for count in range(1, max_count + 1):
        if count_of_counts[count] and cutoff_mass < count_of_counts[1]:
            turing_ratio = (
                (count + 1)
                * count_of_counts[count + 1]
                / (count * count_of_counts[count])
            )
            discount_ratio = (turing_ratio * count_of_counts[1] - cutoff_mass) / (
                count_of_counts[1] - cutoff_mass
            )
            if 0 < discount_ratio < 1:
                discounted[count] = max(
                    round(discount_ratio * count * FIXED_POINT_SCALE), 1
                )
    return discounted


def fit(
    documents: DataFrame,
    order: int = 3,
    max_discounted: int = 5,
    location: str | None = None,
    sizing: TaskLimits = TaskLimits(),
) -> KatzModel:
    """Fit a model on the ``text`` column and write it to the new directory ``location`` (default: a shared work dir).

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. Null text is treated
    as empty, long texts are never truncated, and rows are not deduplicated. Words are identified by 63-bit hashes.
    """
    with ScratchSpace(documents.sparkSession, "katz-corpus") as scratch:
        texts = documents.selectExpr("0L AS doc_id", "text")
        return _fit(texts, lit(True), order, max_discounted, location, scratch, sizing)[
            0
        ]


def score(
    documents: DataFrame,
    model: KatzModel,
    per_token: bool = False,
    sizing: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Score each row of ``doc_id, text`` without truncation, returning ``doc_id`` and these columns:

    ``n_tokens``      number of words plus the end-of-text token; 1 for a null or empty text
    ``n_known``       number of tokens seen in training
    ``base_score``    baseline log10 probability under a unigram model with add-one-half smoothing
    ``score``         log10 probability under the model; 0 if the model was fitted on no rows
    ``n_by_order``    number of tokens whose longest match is a unigram, a bigram, and so on
    ``token_scores``  per-token log10 probabilities that sum to ``score``; only with ``per_token``
    """
    spark = documents.sparkSession
    with ScratchSpace(spark, "katz-corpus") as scratch:
        with ScratchSpace(spark, "katz-words") as word_scratch:
            blocks, _ = _split_into_blocks(documents, lit(False), word_scratch, sizing)
            corpus = word_ids.encode(
                blocks,
                model.table(spark, "vocabulary"),
                model.n_shards[0],
                scratch,
                sizing,
            )
        return _score(corpus, model, per_token, sizing)


def fit_and_score(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    max_discounted: int = 5,
    location: str | None = None,
    sizing: TaskLimits = TaskLimits(),
) -> tuple[KatzModel, DataFrame]:
    """Fit on the rows where ``is_training`` is true and score all rows, reading the texts only once."""
    with ScratchSpace(documents.sparkSession, "katz-corpus") as scratch:
        model, corpus = _fit(
            documents, is_training, order, max_discounted, location, scratch, sizing
        )
        return model, _score(corpus, model, False, sizing)


def _split_into_blocks(
    documents: DataFrame, is_training: Column, scratch: ScratchSpace, sizing: TaskLimits
) -> tuple[BlockTable, int]:
    source = documents.select(
        col("doc_id").cast("long"), is_training.eqNullSafe(True).alias("chosen"), "text"
    )
    return word_ids.split(source, scratch, sizing)


def _fit(
    documents: DataFrame,
    is_training: Column,
    order: int,
    max_discounted: int,
    location: str | None,
    scratch: ScratchSpace,
    sizing: TaskLimits,
) -> tuple[KatzModel, BlockTable]:
    if order < 1 or max_discounted < 1:
        raise ValueError(
            "the order and the highest discounted count must be at least 1"
        )
    spark = documents.sparkSession
    location = location or new_work_dir(spark, "katz-model")
    with ScratchSpace(spark, "katz-words") as word_scratch:
        blocks, n_ngram_shards = _split_into_blocks(
            documents, is_training, word_scratch, sizing
        )
        n_shards = [word_ids.estimate_word_shards(blocks, sizing)] + [
            n_ngram_shards
        ] * (order - 1)
        vocabulary = write_table(
            word_ids.assign_word_ids(blocks, n_shards[0], sizing),
            f"{location}/vocabulary",
        )
        corpus = word_ids.encode(blocks, vocabulary, n_shards[0], scratch, sizing)
    with ScratchSpace(spark, "katz-counts") as count_scratch:
        count_tables = {}
        for n in range(order, 0, -1):
            path = (
                f"{location}/order={n}" if n == order else count_scratch.new_location()
            )
            count_tables[n] = write_table(
                _count_ngrams(corpus, n, n_shards[n - 1], sizing), path
            )
        model = _compute_global_stats(count_tables, max_discounted, location, n_shards)
        for n in range(1, order):
            _write_with_backoff(count_tables[n], count_tables[n + 1], n, model, sizing)
    Folder(spark, location).add_file("model.json", json.dumps(asdict(model)).encode())
    return model, corpus


def _score(
    corpus: BlockTable, model: KatzModel, per_token: bool, sizing: TaskLimits
) -> DataFrame:
    pass_scores = []
    for pass_idx in range(min(SCORING_PASSES, corpus.n_numbers)):
        pass_blocks = corpus.frame.filter(col("number") % SCORING_PASSES == pass_idx)
        renumbered = pass_blocks.withColumn(
            "number", expr(f"number div {SCORING_PASSES}")
        )
        blocks = BlockTable(renumbered, math.ceil(corpus.n_numbers / SCORING_PASSES))
        pass_scores.append(_score_blocks(blocks, model, per_token, sizing))
    return functools.reduce(DataFrame.union, pass_scores)


def _score_blocks(
    blocks: BlockTable, model: KatzModel, per_token: bool, sizing: TaskLimits
) -> DataFrame:
    def score_block(block: dict, block_responses: pa.Table) -> dict:
        return {
            "doc_id": block["doc_ids"],
            **_score_tokens(Stream.of(block), block_responses, lookups, model),
        }

    lookups, responses = {}, []
    with ScratchSpace(blocks.frame.sparkSession, "katz-replies") as scratch:
        for n in range(model.order, 0, -1):
            n_response_columns = 1 if n == model.order else 3
            lookups[n] = ShardLookup(
                blocks.n_numbers,
                model.n_shards[n - 1],
                n,
                n_response_columns,
                sizing.fan_out,
            )
            table = model.table(blocks.frame.sparkSession, f"order={n}")
            order_responses = lookups[n].consult(
                blocks, functools.partial(_distinct_ngrams, n), table, find_entries
            )
            # Staging the responses frees their upstream shuffles. The unigram ones are too small to be worth it.
            responses.append(
                (
                    scratch.stage(order_responses) if n > 1 else order_responses
                ).withColumn("order", lit(n))
            )
        schema = (
            f"{SCORES_SCHEMA}, token_scores array<double>"
            if per_token
            else SCORES_SCHEMA
        )
        return stage(
            parcels.cogroup_blocks(
                blocks.frame,
                functools.reduce(DataFrame.union, responses),
                score_block,
                schema,
            ),
            "scores",
        )


def _distinct_ngrams(order: int, block: dict) -> Columns:
    return Stream.of(block).count_ngrams(order)[0]


def _count_ngrams(
    corpus: BlockTable, order: int, n_shards: int, sizing: TaskLimits
) -> DataFrame:
    def count_block(block: dict) -> Records:
        stream = Stream.of(block).only(np.array(block["chosen"]))
        ngrams, counts = stream.count_ngrams(order)
        if order == 1:
            # The boundary marker at the start of a text does not count as a token.
            counts[ngrams[0] == BOUNDARY] = len(stream.lengths)
        return ngrams, [counts]

    def merge_counts(_: int, records: Columns) -> Columns:
        ngrams, counts = sum_by_key(records[:order], records[order:])
        return [*ngrams, *counts]

    return parcels.aggregate(
        corpus,
        ShuffleRoute(n_shards, order + 1, sizing.fan_out),
        count_block,
        merge_counts,
    )


def _compute_global_stats(
    count_tables: dict[int, DataFrame],
    max_discounted: int,
    location: str,
    n_shards: list[int],
) -> KatzModel:
    """Compute the model's global statistics from each order's count-of-counts histogram."""
    n_bins = max_discounted + 3

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            counts = unpack_columns(shard["entries"])[-1]
            bins = np.minimum(counts, n_bins - 1)
            histogram = {
                "n_ngrams": np.bincount(bins, minlength=n_bins),
                "n_tokens": sum_by_group(bins, counts, n_bins),
            }
            yield pa.record_batch(
                {
                    "order": np.full(n_bins, shard["order"]),
                    "bin": np.arange(n_bins),
                    **histogram,
                }
            )

    shards = functools.reduce(
        DataFrame.union,
        (table.withColumn("order", lit(n)) for n, table in count_tables.items()),
    )
    histograms = shards.mapInArrow(
        build_histograms, "order long, bin long, n_ngrams long, n_tokens long"
    )
    count_of_counts = {n: [0] * n_bins for n in count_tables}
    n_tokens = 0
    for order, count, n_ngrams, n_occurrences in (
        histograms.groupBy("order", "bin").sum("n_ngrams", "n_tokens").collect()
    ):
        count_of_counts[order][count] = n_ngrams
        n_tokens += n_occurrences if order == 1 else 0
    discounted = [
        good_turing_counts(count_of_counts[n], max_discounted)
        for n in sorted(count_tables)
    ]
    leftover = sum(
        count_of_counts[1][count] * (count * FIXED_POINT_SCALE - discounted_count)
        for count, discounted_count in enumerate(discounted[0])
    )
    return KatzModel(
        location, n_shards, n_tokens, sum(count_of_counts[1]), leftover, discounted
    )


def _write_with_backoff(
    table: DataFrame,
    next_order_table: DataFrame,
    order: int,
    model: KatzModel,
    sizing: TaskLimits,
) -> None:
    """Write one order's counts with their ``leftover`` and ``covered`` mass, aggregated from the next higher order."""
    n_shards, n_next_order_shards = model.n_shards[order - 1 : order + 1]
    lookup = ShardLookup(
        n_next_order_shards,
        n_shards,
        n_asked=order,
        n_replied=1,
        fan_out=sizing.fan_out,
    )
    route = ShuffleRoute(n_shards, order + 2, sizing.fan_out)

    def get_distinct_suffixes(shard: dict) -> Columns:
        # Entries are sorted, so equal suffixes are adjacent.
        suffixes = unpack_columns(shard["entries"])[:order]
        run_starts = np.flatnonzero(arrays.is_row_run_start(suffixes))
        return [column[run_starts] for column in suffixes]

    def sum_by_history(shard: dict, responses: pa.Table) -> dict:
        *ngrams, counts = unpack_columns(shard["entries"])
        is_first = arrays.is_row_run_start(ngrams[:order])
        (suffix_counts,) = lookup.replies(
            responses, [column[is_first] for column in ngrams[:order]]
        )
        covered = model.discount(order, suffix_counts)[np.cumsum(is_first) - 1]
        histories, sums = sum_by_key(
            ngrams[1:],
            [counts * FIXED_POINT_SCALE - model.discount(order + 1, counts), covered],
        )
        messages = route.send(
            shard["number"], route.targets_of(histories), [*histories, *sums]
        )
        return dict(zip(messages.column_names, messages.columns))

    def add_backoff_columns(shard: dict, messages: pa.Table) -> dict:
        entries, (*histories, leftover, covered) = unpack_columns(
            shard["entries"]
        ), route.receive(messages)
        row_idx = find_row_indices(entries[:order], histories)
        sums = [
            sum_by_group(row_idx, column, len(entries[0]))
            for column in (leftover, covered)
        ]
        return {
            "number": [shard["number"]],
            "entries": [pack_columns([*entries, *sums])],
        }

    with ScratchSpace(table.sparkSession, "katz-suffixes") as scratch:
        responses = lookup.consult(
            BlockTable(next_order_table, n_next_order_shards),
            get_distinct_suffixes,
            table,
            find_entries,
        )
        partial_sums = parcels.cogroup_blocks(
            next_order_table,
            scratch.stage(responses),
            sum_by_history,
            parcels.MESSAGE_SCHEMA,
        )
        write_table(
            parcels.cogroup_blocks(
                table, route.deliver(partial_sums), add_backoff_columns, SHARDS_SCHEMA
            ),
            f"{model.location}/order={order}",
        )


def _score_tokens(
    stream: Stream,
    responses: pa.Table,
    lookups: dict[int, ShardLookup],
    model: KatzModel,
) -> dict:
    """Score a block's tokens with a vectorised backoff recursion. A token's history is the n-gram ending before it."""
    orders = responses["order"].to_numpy()
    token_positions = stream.predicted()
    n_tokens = stream.lengths - 1

    # For each order: the response columns with a trailing sentinel row of zeros, and the row index of each position.
    columns, row_idx = {}, {}
    for n, lookup in lookups.items():
        ngrams, row_idx[n] = stream.locate_ngrams(n)
        columns[n] = [
            np.append(column, 0)
            for column in lookup.replies(responses.filter(orders == n), ngrams)
        ]
    counts = {n: columns[n][0][row_idx[n][token_positions]] for n in lookups}

    def get_history_stats(n: int, token_idx: np.ndarray) -> tuple:
        """Return the fixed-point count, ``leftover`` and ``covered`` of each selected token's ``n``-word history."""
        count = model.n_tokens
        leftover = model.unigram_spare
        covered = 0
        if n:
            history_idx = row_idx[n][token_positions[token_idx] - 1]
            count, leftover, covered = (column[history_idx] for column in columns[n])
        return (
            (count + (leftover == 0)) * FIXED_POINT_SCALE,
            np.where(leftover == 0, FIXED_POINT_SCALE, leftover),
            covered,
        )

    def compute_probabilities(n: int, token_idx: np.ndarray) -> np.ndarray:
        """Return the probability of each selected token given the preceding ``n - 1`` words."""
        total, leftover, covered = get_history_stats(n - 1, token_idx)
        probs = model.discount(n, counts[n][token_idx]) / total
        unseen = np.flatnonzero(probs == 0)
        if n == 1:
            probs[unseen] = leftover / total
            return probs
        # An unseen history has all-zero statistics, which gives it a backoff weight of 1.
        lower_order_total = get_history_stats(n - 2, token_idx[unseen])[0]
        alpha = (leftover[unseen] / total[unseen]) * (
            lower_order_total / (lower_order_total - covered[unseen])
        )
        probs[unseen] = alpha * compute_probabilities(n - 1, token_idx[unseen])
        return probs

    doc_idx = arrays.lengths_to_segment_ids(n_tokens)
    n_bins = model.order + 1
    scores = np.log10(
        compute_probabilities(model.order, np.arange(len(token_positions)))
    )
    base_scores = np.log10(
        (counts[1] + 0.5) / (model.n_tokens + 0.5 * (model.n_words + 1))
    )
    matched_order = sum(order_counts > 0 for order_counts in counts.values())
    n_by_order = np.bincount(
        doc_idx * n_bins + matched_order, minlength=len(n_tokens) * n_bins
    ).reshape(-1, n_bins)[:, 1:]
    return {
        "n_tokens": n_tokens,
        "n_known": n_by_order.sum(axis=1),
        "base_score": np.bincount(doc_idx, base_scores),
        "score": np.bincount(doc_idx, scores),
        "n_by_order": n_by_order.tolist(),
        "token_scores": arrays.to_list_array(
            scores, arrays.lengths_to_offsets(n_tokens)
        ),
    }
