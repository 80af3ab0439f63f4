"""Tokenizer adapters for token counting: split text into pre-tokens and count the pieces in each.

A pre-token is a span of text that the tokenizer's model encodes independently of its neighbours.
"""

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa

from lumenfold.llm.pretokenizer import find_piece_offsets
from lumenfold.llm.text import TokenizedTexts, to_byte_buffer, from_byte_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and all others to code points starting at 256.
VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_TO_CODEPOINT = {
    byte: 256 + index
    for index, byte in enumerate(sorted(set(range(256)) - VISIBLE_BYTES))
}
# Represents a space in a SentencePiece vocabulary.
SPACE_MARKER = "▁"
# Prefix that marks an added token. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARKER = b"\xff"


class TokenModel(Protocol):
    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split each text into pre-tokens, returned as bytes. A null text has none."""

    def count(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the number of tokens in each pre-token."""


def load_tokenizer(path: str | None = None) -> TokenModel:
    """Load a ``tokenizers`` ``.json`` or ``sentencepiece`` ``.model`` file, by default from ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{file.name} is neither a .json nor a .model file")
    return (
        HuggingFaceModel(file.read_text("utf-8"))
        if file.suffix == ".json"
        else SentencePieceModel(file.read_bytes())
    )


class HuggingFaceModel:
    """Adapter for a Hugging Face tokenizer.

    Added tokens, including special tokens, are extracted first and count as one token each. No BOS or EOS tokens are
    inserted.
    """

    def __init__(self, config_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = [
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        ]
        if any(
            token[option] for token in added_tokens for option in unsupported_options
        ) or config["model"].get("dropout"):
            raise ValueError(
                "tokens can be counted only without dropout, and if added tokens match just as written"
            )
        added_token_bytes = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = set(added_token_bytes)
        self._added_pattern = re.compile(
            b"(%s)" % (b"|".join(map(re.escape, added_token_bytes)) or b"(?!)")
        )
        # The GPT-2 pattern has a vectorized fast path, which applies only if the text is not modified first.
        is_gpt2 = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self._is_plain = (
            is_gpt2
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        if not self._is_plain:
            return _to_tokenized_texts(
                [list(self._split_text(text)) for text in _decode_texts(texts)]
            )
        data, offsets = to_byte_buffer(texts)
        spans = zip(offsets.tolist(), offsets[1:].tolist())
        added_bounds = [
            bound
            for span in spans
            for match in self._added_pattern.finditer(data, *span)
            for bound in match.span()
        ]
        starts = find_piece_offsets(
            data, np.union1d(offsets, np.array(added_bounds, np.int64))
        )
        if added_bounds:
            is_within_added = np.searchsorted(added_bounds, starts, "right") % 2 == 1
            starts = np.union1d(starts[~is_within_added], added_bounds)
        return TokenizedTexts(
            from_byte_buffer(data, starts), np.searchsorted(starts, offsets)
        )

    def count(self, pre_tokens: list[bytes]) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        if not self._is_plain:
            return [
                (
                    1
                    if word.startswith(ADDED_TOKEN_MARKER)
                    else len(tokenize(word.decode()))
                )
                for word in pre_tokens
            ]
        mapped_words = (
            word.decode("latin-1").translate(BYTE_TO_CODEPOINT) for word in pre_tokens
        )
        return [
            1 if word in self._added else len(tokenize(mapped))
            for word, mapped in zip(pre_tokens, mapped_words)
        ]

    def _split_text(self, text: str) -> Iterator[bytes]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        for index, part in enumerate(self._added_pattern.split(text.encode())):
            if index % 2:
                yield ADDED_TOKEN_MARKER + part
            elif part:
                normalized = (
                    normalizer.normalize_str(part.decode())
                    if normalizer
                    else part.decode()
                )
                words = (
                    [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]
                    if pre_tokenizer
                    else [normalized]
                )
                yield from map(str.encode, words)


class SentencePieceModel:
    """Adapter for a SentencePiece model.

    A pre-token is a word with its leading spaces. Control tokens that appear in the input are treated as ordinary text.
    """

    # Protobuf fields that, when appended to a serialized model, disable normalization so pre-tokens pass through
    # unchanged: no character map, no dummy prefix and no whitespace removal.
    KEEP_AS_IS = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
    PRE_TOKEN = re.compile(f"{SPACE_MARKER}*+[^{SPACE_MARKER}]++|{SPACE_MARKER}++")

    def __init__(self, model_proto: bytes):
        from sentencepiece import SentencePieceProcessor

        self._whole = SentencePieceProcessor(model_proto=model_proto)
        self._bare = SentencePieceProcessor(model_proto=model_proto + self.KEEP_AS_IS)
        if any(
            SPACE_MARKER in self._whole.id_to_piece(piece_id).lstrip(SPACE_MARKER)
            for piece_id in range(len(self._whole))
        ):
            raise ValueError(
                "this model has pieces that span words, so its texts have no pre-tokens"
            )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        return _to_tokenized_texts(
            [
                self.PRE_TOKEN.findall(self._whole.normalize(text))
                for text in _decode_texts(texts)
            ]
        )

    def count(self, pre_tokens: list[bytes]) -> list[int]:
        return [len(self._bare.encode(word.decode())) for word in pre_tokens]


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    )


def _to_tokenized_texts(
    token_lists: list[list[bytes]] | list[list[str]],
) -> TokenizedTexts:
    list_array = pa.array(token_lists, pa.list_(pa.binary()))
    return TokenizedTexts(list_array.values, list_array.offsets.to_numpy())
