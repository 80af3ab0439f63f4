"""Encode a corpus as blocks of word ids using a sharded vocabulary of any size. Frequent words get small ids."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumenfold.llm import parcels
from lumenfold.llm.arrays import (
    Columns,
    count_unique_rows,
    group_rows,
    lookup_values,
    lengths_to_offsets,
    concat_ranges,
    sum_by_key,
)
from lumenfold.llm.parcels import (
    BlockTable,
    ShardLookup,
    Records,
    ShuffleRoute,
    TaskLimits,
    pack_columns,
    unpack_columns,
)
from lumenfold.llm.staging import ScratchSpace
from lumenfold.llm.text import hash_strings, tokenize_on_whitespace

# BOUNDARY marks the end of a document and also serves as the context for its first word.
UNKNOWN, BOUNDARY, FIRST_WORD = 0, 1, 2

CORPUS_SCHEMA = (
    "doc_ids array<long>, chosen array<boolean>, words binary, tokens binary"
)


class Stream(NamedTuple):
    """A block's ``tokens`` as indices into its sorted word ``ids``. Each document starts and ends with a boundary."""

    ids: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(block: dict) -> "Stream":
        return Stream(*unpack_columns(block["words"]), *unpack_columns(block["tokens"]))

    def predicted(self) -> np.ndarray:
        """Return all token positions except each document's leading boundary."""
        return concat_ranges(
            lengths_to_offsets(self.lengths)[:-1] + 1, self.lengths - 1
        )

    def only(self, doc_mask: np.ndarray) -> "Stream":
        """Return a stream of the documents selected by a boolean mask."""
        return Stream(
            self.ids,
            self.tokens[np.repeat(doc_mask, self.lengths)],
            self.lengths[doc_mask],
        )

    def count_ngrams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the distinct n-grams in ascending order and their counts."""
        ngrams, counts = count_unique_rows(self._windows(order)[1])
        return [self.ids[column] for column in ngrams], counts

    def locate_ngrams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the sorted distinct n-grams and the index of the one ending at each position, or -1 if none does."""
        has_ngram, columns = self._windows(order)
        first_indices, group_ids = group_rows(columns)
        ngram_indices = np.full(len(self.tokens), -1)
        ngram_indices[has_ngram] = group_ids
        return [self.ids[column[first_indices]] for column in columns], ngram_indices

    def _windows(self, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
        has_ngram = np.ones(len(self.tokens), bool)
        has_ngram[
            concat_ranges(
                lengths_to_offsets(self.lengths)[:-1],
                np.minimum(self.lengths, order - 1),
            )
        ] = False
        return has_ngram, [
            self.tokens[np.roll(has_ngram, -lag)] for lag in range(order)
        ]


def split(
    documents: DataFrame, scratch: ScratchSpace, limits: TaskLimits
) -> tuple[BlockTable, int]:
    """Tokenize ``doc_id, chosen, text`` rows into blocks of distinct hashed ``words`` and ``tokens`` indexing them."""

    def build_block(batch: pa.RecordBatch) -> dict:
        words = tokenize_on_whitespace(batch["text"])
        encoded = words.values.dictionary_encode()
        hashes = hash_strings(encoded.dictionary)
        tokens = encoded.indices.to_numpy()
        return {
            "doc_ids": batch["doc_id"].to_pylist(),
            "chosen": batch["chosen"].to_pylist(),
            "words": pack_columns([hashes, np.bincount(tokens)]),
            "tokens": pack_columns([tokens, words.counts]),
            "n_words": len(hashes),
            "n_records": len(tokens) + len(batch),
        }

    return parcels.write_document_blocks(
        documents, build_block, f"{CORPUS_SCHEMA}, n_words long", scratch, limits
    )


def estimate_word_shards(blocks: BlockTable, limits: TaskLimits) -> int:
    """Estimate the shard count for unigrams, which are far fewer per block than higher-order n-grams."""
    return math.ceil(
        (blocks.frame.selectExpr("sum(n_words)").first()[0] or 1) / limits.shard_records
    )


def assign_word_ids(blocks: BlockTable, n_shards: int, limits: TaskLimits) -> DataFrame:
    """Build the vocabulary of tokenized blocks. Ids interleave across shards, by descending frequency within each."""

    def assign_shard_ids(shard: int, records: Columns) -> Columns:
        (hashes,), (counts,) = sum_by_key(records[:1], records[1:])
        return [
            hashes,
            FIRST_WORD
            + np.argsort(np.argsort(-counts, kind="stable")) * n_shards
            + shard,
        ]

    return parcels.aggregate(
        _select_words(blocks),
        ShuffleRoute(n_shards, 2, limits.fan_out),
        _count_words,
        assign_shard_ids,
    )


def encode(
    blocks: BlockTable,
    vocabulary: DataFrame,
    n_shards: int,
    scratch: ScratchSpace,
    limits: TaskLimits,
) -> BlockTable:
    """Encode tokenized blocks with vocabulary ids and stage them in the format that ``Stream`` reads."""
    lookup = ShardLookup(
        blocks.n_numbers, n_shards, n_asked=1, n_replied=1, fan_out=limits.fan_out
    )

    def encode_block(block: dict, responses: pa.Table) -> dict:
        tokens, lengths = unpack_columns(block["tokens"])
        ids = np.concatenate(
            [[UNKNOWN, BOUNDARY], *lookup.replies(responses, _count_words(block)[0])]
        )
        first_indices, local_ids = group_rows([ids])
        boundary_positions = np.repeat(lengths_to_offsets(lengths), 2)[1:-1]
        stream = np.insert(local_ids[FIRST_WORD:][tokens], boundary_positions, BOUNDARY)
        packed = {
            "words": [pack_columns([ids[first_indices]])],
            "tokens": [pack_columns([stream, lengths + 2])],
        }
        return {
            name: [block[name]] for name in ("number", "doc_ids", "chosen")
        } | packed

    responses = lookup.consult(
        _select_words(blocks),
        lambda block: _count_words(block)[0],
        vocabulary,
        find_entries,
    )
    return blocks._replace(
        frame=scratch.stage(
            parcels.cogroup_blocks(
                blocks.frame, responses, encode_block, f"number long, {CORPUS_SCHEMA}"
            )
        )
    )


def find_entries(entries: Columns, wanted: Columns) -> Columns:
    """Look up the ``wanted`` keys in a shard's ``entries``, whose key columns come first."""
    return lookup_values(entries[: len(wanted)], entries[len(wanted) :], wanted)


def _count_words(block: dict) -> Records:
    hashes, counts = unpack_columns(block["words"])
    return [hashes], [counts]


def _select_words(blocks: BlockTable) -> BlockTable:
    return blocks._replace(frame=blocks.frame.select("number", "words"))
