"""Count the tokens in each document without encoding the full text.

A corpus has far fewer distinct pre-tokens than pre-token occurrences. Each distinct pre-token is encoded once, and only
its piece count is kept. This vocabulary is joined to each document's pre-token frequencies, and the products are
summed.

Pre-token frequencies are as skewed as word frequencies, so the join has two parts. The most common pre-tokens, capped
in number and length, are broadcast and summed map-side, which covers the hot keys and nearly all rows. The remaining
frequencies go through a shuffle join with the full vocabulary. Document text is never shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    monotonically_increasing_id,
)

from lumenfold.llm.arrays import (
    to_list_array,
    count_unique_rows,
    sum_by_group,
    lengths_to_segment_ids,
)
from lumenfold.llm.staging import ScratchSpace, stage
from lumenfold.llm.text import (
    BATCH_BYTES,
    rebatch_by_bytes,
    map_text_batches,
    prepare_workers,
)
from lumenfold.llm.token_models import TokenModel
from lumenfold.operators.distribution import salted_join

# Maximum number and byte length of broadcast pre-tokens, which caps the broadcast at 11 MB.
COMMON_PRE_TOKENS, COMMON_BYTES = 250_000, 32
# Number of pre-token counts that a task buffers before aggregating and flushing them.
MAX_BUFFERED_PRE_TOKENS = 1_000_000

FREQUENCIES_SCHEMA = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token: binary, frequency: long>>"


def count_tokens(
    documents: DataFrame, tokenizer: TokenModel, n_common: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each ``doc_id, text`` row.

    Counts match the tokenizer's own library, without BOS or EOS tokens. Texts are never truncated, and a null text is
    treated as empty. Rows with a null or duplicate ID are counted independently. No other columns are read, and empty
    input gives empty output. ``n_common`` limits the broadcast size and does not affect the result.
    """
    spark = documents.sparkSession
    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    with ScratchSpace(spark, "token-counts") as scratch:
        vocabulary_df = scratch.stage(_build_vocabulary(texts_df, broadcast_tokenizer))
        common_vocab = _collect_common_pre_tokens(vocabulary_df, n_common)
        frequencies_df = _compute_doc_frequencies(
            texts_df, broadcast_tokenizer, spark.sparkContext.broadcast(common_vocab)
        )
        staged_df = scratch.stage(
            frequencies_df.withColumn("row", monotonically_increasing_id())
        )
        joined_df = staged_df.join(
            _count_rare_tokens(staged_df, vocabulary_df).hint("merge"), "row", "left"
        )
        counts_df = joined_df.selectExpr(
            "doc_id", "n_bytes", "n_tokens + coalesce(n_rare, 0) AS n_tokens"
        )
        return stage(counts_df, "token-counts")


def pre_token_counts(documents: DataFrame, tokenizer: TokenModel) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and ``n_pieces``.

    Summing ``occurrences * n_pieces`` gives the corpus size in tokens in a single pass. Rows where both are high show
    what the tokenizer encodes inefficiently.
    """
    return _build_vocabulary(
        documents, documents.sparkSession.sparkContext.broadcast(tokenizer)
    )


def _build_vocabulary(
    texts_df: DataFrame, tokenizer: Broadcast[TokenModel]
) -> DataFrame:
    def merge_counts(partial_counts: list[pa.Array]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return pa.table(
            {"pre_token": sums["values"], "occurrences": sums["counts_sum"]}
        ).to_batches()

    def count_pre_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            partial_counts.append(
                tokenizer.value.split(batch["text"]).values.value_counts()
            )
            if sum(map(len, partial_counts)) > MAX_BUFFERED_PRE_TOKENS:
                yield from merge_counts(partial_counts)
                partial_counts = []
        yield from merge_counts(partial_counts) if partial_counts else []

    @arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(tokenizer.value.count(pre_tokens.to_pylist()), pa.int32())

    prepare_workers(texts_df)
    partial_counts_df = texts_df.select("text").mapInArrow(
        count_pre_tokens, "pre_token binary, occurrences long"
    )
    counts_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return counts_df.withColumn("n_pieces", count_pieces("pre_token"))


def _collect_common_pre_tokens(vocabulary_df: DataFrame, n_common: int) -> pa.Table:
    """Collect up to ``n_common`` of the most frequent short pre-tokens, taking only whole log-frequency buckets."""
    short_df = vocabulary_df.filter(length("pre_token") <= COMMON_BYTES)
    short_df = short_df.withColumn("level", expr("int(8 * log2(occurrences))"))
    histogram = sorted(short_df.groupBy("level").count().collect(), reverse=True)
    excluded_levels = (
        level
        for (level, _), n in zip(histogram, np.cumsum([n for _, n in histogram]))
        if n > n_common
    )
    return (
        short_df.filter(col("level") > next(excluded_levels, -1))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _compute_doc_frequencies(
    texts_df: DataFrame,
    tokenizer: Broadcast[TokenModel],
    common_vocab: Broadcast[pa.Table],
) -> DataFrame:
    """Compute each document's ``n_tokens`` from common pre-tokens, and the frequencies of its ``rare`` pre-tokens."""

    def join_common_vocab(batch: pa.RecordBatch) -> dict:
        pre_tokens = tokenizer.value.split(batch["text"])
        encoded = pre_tokens.values.dictionary_encode()
        (doc_indices, codes), frequencies = count_unique_rows(
            [
                lengths_to_segment_ids(pre_tokens.counts),
                encoded.indices.to_numpy().astype(np.int64),
            ]
        )
        common_codes = (
            pc.index_in(common_vocab.value["pre_token"], encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        # Common pre-tokens missing from this batch have index -1, so they are written to the extra last slot.
        n_pieces = np.full(len(encoded.dictionary) + 1, -1)
        n_pieces[common_codes] = common_vocab.value["n_pieces"].to_numpy()
        rare_indices = np.flatnonzero(n_pieces[codes] < 0)
        rare_counts = pa.record_batch(
            {
                "pre_token": encoded.dictionary.take(codes[rare_indices]),
                "frequency": frequencies[rare_indices],
            }
        )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64()),
            "n_tokens": sum_by_group(
                doc_indices, frequencies * np.maximum(n_pieces[codes], 0), len(batch)
            ),
            "rare": to_list_array(
                rare_counts.to_struct_array(),
                np.searchsorted(doc_indices[rare_indices], np.arange(len(batch) + 1)),
            ),
        }

    return map_text_batches(
        texts_df, join_common_vocab, FREQUENCIES_SCHEMA, 2 * BATCH_BYTES
    )


def _count_rare_tokens(
    frequencies_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Count the tokens in each row's rare pre-tokens.

    The join is salted because a pre-token that is too long to broadcast can still be a hot key.
    """
    # Hash long pre-tokens to bound the join key size. The extra byte prevents collisions with short pre-tokens.
    join_key = f"if(length(pre_token) > {COMMON_BYTES}, concat(unhex(sha2(pre_token, 256)), X'00'), pre_token) AS key"
    rare_df = frequencies_df.selectExpr("row", "inline(rare)").selectExpr(
        "row", join_key, "frequency"
    )
    joined_df = salted_join(
        rare_df, vocabulary_df.selectExpr(join_key, "n_pieces"), "key", ["row"]
    )
    return joined_df.groupBy("row").agg(expr("sum(frequency * n_pieces) AS n_rare"))
