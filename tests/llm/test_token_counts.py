"""Tests for token counts, checked against the Hugging Face and SentencePiece libraries on synthetic texts."""

import functools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from lumenfold.llm import queries
from lumenfold.llm.token_counts import count_tokens, pre_token_counts
from lumenfold.llm.token_models import (
    DEFAULT_TOKENIZER,
    HuggingFaceModel,
    load_tokenizer,
)
from tests.llm.corpus import documents, random_sentence, with_edge_case_rows
from tests.support.rows import assert_same_rows, read_table_rows

TOKENIZER_FILES = (DEFAULT_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model")
TEXT_FRAGMENTS = [
    *"aZ9 \n\t'!é́İ日🙂▁\xa0\x00\x1c",
    "  ",
    "'s",
    "'ll",
    "the",
    "<s>",
    "<|endoftext|>",
    "<|endoftext",
    "|>",
]
TEXT_FRAGMENTS += ["<|startoftext|>", "<|ENDOFTEXT|>"]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@functools.cache
def library_count(name):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def expected_rows(rows, name=DEFAULT_TOKENIZER):
    return [
        (doc_id, len((text or "").encode()), library_count(name)(text or ""))
        for doc_id, text in rows
    ]


def random_texts(n_texts):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_per_pre_token_sum_to_library_count(name):
    model = load_tokenizer(tokenizer_path(name))
    texts = random_texts(10_000)
    pre_tokens = model.split(pa.array(texts))
    cumulative_counts = np.cumsum([0, *model.count(pre_tokens.values.to_pylist())])
    assert np.diff(cumulative_counts[pre_tokens.offsets]).tolist() == list(
        map(library_count(name), texts)
    )


def test_pre_tokenization_matches_library_across_code_points():
    code_points = [
        cp
        for cp in [*range(0x33500), *range(0xE0000, 0xE0200)]
        if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"a{chr(cp)}1{chr(cp)}!{chr(cp)}" for cp in code_points)
    pre_tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path(DEFAULT_TOKENIZER)
    ).pre_tokenizer
    actual = load_tokenizer().split(pa.array([text])).values.to_pylist()
    assert np.array_equal(
        list(map(len, actual)),
        [len(word) for word, _ in pre_tokenizer.pre_tokenize_str(text)],
    )


@pytest.mark.parametrize(
    "name, n_common",
    [
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[0], 100),
        (TOKENIZER_FILES[1], 100),
        (TOKENIZER_FILES[2], 10**6),
    ],
)
def test_counts_match_library_regardless_of_join_split(spark, name, n_common):
    rng = random.Random(1)
    texts = [
        *random_texts(300),
        random_sentence(rng, 100_000),
        *(f"{'-' * 70} {random_sentence(rng, 3)}" for _ in range(1_500)),
    ]
    rows = with_edge_case_rows(texts)
    counts_df = count_tokens(
        documents(spark, rows), load_tokenizer(tokenizer_path(name)), n_common
    )
    assert_same_rows(counts_df.collect(), expected_rows(rows, name))


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_empty_table_and_null_or_empty_texts(spark, rows):
    counts_df = count_tokens(documents(spark, rows), load_tokenizer())
    assert counts_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_bytes", "bigint"),
        ("n_tokens", "bigint"),
    ]
    assert_same_rows(counts_df.collect(), expected_rows(rows))


def test_returns_one_row_per_distinct_pre_token(spark):
    rows = [(1, "a cat<|endoftext|> cat"), (2, " cat zxqv"), (3, "a")]
    occurrences = {"a": 2, " cat": 3, "<|endoftext|>": 1, " zxqv": 1}
    expected = [
        (word.encode(), n, library_count(DEFAULT_TOKENIZER)(word))
        for word, n in occurrences.items()
    ]
    assert_same_rows(
        pre_token_counts(documents(spark, rows), load_tokenizer()).collect(), expected
    )


def test_rejects_unsupported_tokenizers():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))
    tokenizer.add_tokens([tokenizers.AddedToken("<mask>", lstrip=True)])
    with pytest.raises(ValueError, match="just as written"):
        HuggingFaceModel(tokenizer.to_str())
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))


def test_query_matches_library(spark, medium):
    counts = expected_rows(
        (row["doc_id"], row["text"]) for row in read_table_rows(medium, "documents")
    )
    expected = [(*row, row[2] > 512) for row in counts]
    assert 0 < sum(row[3] for row in expected) < len(expected)
    assert_same_rows(queries.document_token_counts(spark, medium).collect(), expected)
