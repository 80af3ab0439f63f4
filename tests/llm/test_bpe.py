import hashlib
import random
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.llm import bpe, queries
from lumenfold.llm.arrays import to_list_array
from lumenfold.llm.pretokenizer import find_piece_offsets
from lumenfold.llm.text import to_byte_buffer, from_byte_buffer
from tests.llm import corpus
from tests.llm.conftest import SPLIT_PATTERN
from tests.support.rows import assert_same_rows, read_table_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    "'''   stremvldSé1٣.!\n\t\xa0\u3000\x1c\x00日🙂", max_size=25
)


def encode_texts(tokenizer, texts):
    return to_list_array(*tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()


@settings(max_examples=600, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_pretokenizer_matches_split_regex(texts):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    pieces = from_byte_buffer(
        data, find_piece_offsets(data, offsets), pa.string()
    ).to_pylist()
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), max_size=4))
def test_token_ids_match_tiktoken(tokenizer, public_encoder, texts):
    assert encode_texts(tokenizer, texts) == [public_encoder(text) for text in texts]


def test_encodes_code_points_from_all_unicode_planes(tokenizer, public_encoder):
    code_points = [
        cp
        for cp in (*range(0x3000), *range(0x3000, sys.maxunicode, 23))
        if not 0xD800 <= cp < 0xE000
    ]
    text = "".join(f"{chr(cp)}'s\n\n{chr(cp)} " for cp in code_points)
    assert encode_texts(tokenizer, [text]) == [public_encoder(text)]


def test_encodes_long_pieces_with_full_cache(tokenizer, public_encoder, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 3)
    letters = "".join(random.Random(1).choices("etaoinsh", k=20_000))
    for text in [
        "a" * 10_001,
        " " * 5_000 + "x",
        letters,
        "=" * 40,
        "=" * 41,
        "<|endoftext|> the the",
        letters[:40],
    ]:
        assert encode_texts(tokenizer, [text, text]) == [public_encoder(text)] * 2


@settings(deadline=None)
@given(texts=st.lists(st.binary(max_size=20), max_size=4))
def test_round_trip_preserves_invalid_utf8(tokenizer, texts):
    assert (
        tokenizer.decode(*tokenizer.encode(pa.array(texts, pa.binary()))).to_pylist()
        == texts
    )


def test_round_trip_with_offsets_on_edge_case_rows(spark, tokenizer, public_encoder):
    rows = corpus.with_edge_case_rows(
        [
            corpus.random_sentence(random.Random(size), size)
            for size in (1, 5, 50, 100_000)
        ]
    )
    documents_df = corpus.documents(spark, rows).selectExpr(
        "*", "'old' AS token_ids", "'old' AS decoded"
    )
    results = bpe.decode(bpe.encode(documents_df, tokenizer), tokenizer).collect()
    assert [row[:2] for row in results] == rows
    for row in results:
        assert (
            row.token_ids == public_encoder(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
        assert row.score == "score" and len(row.token_offsets) == len(row.token_ids)
    assert bpe.encode(
        corpus.documents(spark, [(1, "é the end")]), tokenizer
    ).first().token_offsets == [0, 2, 6]


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 60_000, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == [
        b"",
        b"",
        b"ab",
    ]


def test_query_digests_match_tiktoken(spark, medium, public_encoder):
    def expected_row(row):
        ids = public_encoder(row["text"])
        hashes = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        return row["doc_id"], len(ids), *hashes

    assert_same_rows(
        queries.token_round_trip(spark, medium).collect(),
        map(expected_row, read_table_rows(medium, "documents")),
    )


def test_empty_table_and_incomplete_vocabulary(spark, tokenizer):
    assert bpe.encode(corpus.documents(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})
