"""Hashed n-gram text features, and incremental feature selection for a fitted classifier.

The n-grams of a text are its word unigrams, its word bigrams, and the byte 5-grams of each space-padded word. Every
n-gram is a candidate feature. It is selected if the classifier's errors on the texts that contain it are more biased
than chance would explain, given the number of candidates (grafting: Perkins, Lacker and Theiler, 2003).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lumenfold.llm.arrays import (
    group_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_by_key,
    hash_windows,
)
from lumenfold.llm.text import (
    TokenizedTexts,
    tokenize_without_punctuation,
    to_byte_buffer,
    hash_strings,
    map_text_batches,
)

RUN_BYTES = 5
# Rows with a smaller absolute error generate no candidate n-grams, but still count when candidates are scored.
MIN_SIGNIFICANT_ERROR = 0.1


def extract_ngram_hashes(
    words: TokenizedTexts, allowed_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs, optionally restricted to ``allowed_hashes``."""

    def filter_windows(
        hashes: np.ndarray, segment_ids: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = segment_ids[: len(hashes)] == segment_ids[width - 1 :]
        if allowed_hashes is not None:
            mask &= pc.is_in(hashes, pa.array(allowed_hashes)).to_numpy(
                zero_copy_only=False
            )
        return segment_ids[: len(hashes)][mask], hashes[mask]

    encoded = words.values.dictionary_encode()
    text_ids = lengths_to_segment_ids(words.counts)
    codes = encoded.indices.to_numpy().astype(np.int64)
    word_hashes = hash_strings(encoded.dictionary)[codes]
    ngrams = [
        filter_windows(hash_windows(word_hashes, width), text_ids, width)
        for width in (1, 2)
    ]

    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise("", encoded.dictionary, "", " ")
    )
    vocab_ids, subword_hashes = filter_windows(
        hash_windows(data, RUN_BYTES),
        lengths_to_segment_ids(np.diff(offsets)),
        RUN_BYTES,
    )
    n_subwords = np.bincount(vocab_ids, minlength=len(encoded.dictionary))
    ngrams.append(
        (
            text_ids.repeat(n_subwords[codes]),
            subword_hashes[
                concat_ranges(lengths_to_offsets(n_subwords)[codes], n_subwords[codes])
            ],
        )
    )
    pairs = [np.concatenate(column) for column in zip(*ngrams)]
    distinct_indices, _ = group_rows(pairs)
    return pairs[0][distinct_indices], pairs[1][distinct_indices]


def select_informative_ngrams(errors_df: DataFrame, min_evidence: float) -> np.ndarray:
    """Return the sorted hashes of n-grams that reach ``min_evidence``, given materialised ``text, error`` rows.

    Evidence is ``sum(error) ** 2 / sum(error ** 2)`` over the texts that contain the n-gram. It is about 1 by chance
    and never exceeds the number of those texts, so a single wrong label cannot get an n-gram selected.
    """

    def find_significant_ngrams(
        df: DataFrame, allowed_hashes: np.ndarray | None
    ) -> np.ndarray:
        def sum_errors_by_ngram(batch: pa.RecordBatch) -> dict:
            text_ids, hashes = extract_ngram_hashes(
                tokenize_without_punctuation(batch["text"]), allowed_hashes
            )
            errors = batch["error"].to_numpy()[text_ids]
            (hashes,), (error_sums, squared_error_sums) = sum_by_key(
                [hashes], [errors, errors * errors]
            )
            return {"ngram": hashes, "total": error_sums, "squares": squared_error_sums}

        grouped_sums = map_text_batches(
            df, sum_errors_by_ngram, "ngram long, total double, squares double"
        ).groupBy("ngram")
        evidence_df = grouped_sums.agg(
            expr("try_divide(pow(sum(total), 2), sum(squares)) AS evidence")
        )
        selected_df = evidence_df.filter(F.round("evidence", 6) >= min_evidence).select(
            "ngram"
        )
        return np.sort(selected_df.toArrow()["ngram"].to_numpy())

    candidates = find_significant_ngrams(
        errors_df.filter(F.abs("error") >= MIN_SIGNIFICANT_ERROR), None
    )
    return (
        find_significant_ngrams(errors_df, candidates)
        if len(candidates)
        else candidates
    )
