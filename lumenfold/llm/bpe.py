"""Byte-level BPE encoding and decoding with a given table of merge ranks."""

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lumenfold.llm.arrays import to_list_array, lengths_to_offsets
from lumenfold.llm.pretokenizer import find_piece_offsets
from lumenfold.llm.text import (
    to_byte_buffer,
    map_text_column,
    prepare_workers,
    from_byte_buffer,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 400_000
# Pieces up to this length are cached and use the vectorised merge, whose cost is quadratic in the piece length.
SHORT_PIECE_BYTES = 40
NO_MERGE_RANK = np.iinfo(np.int32).max


class Tokenizer:
    """Encodes and decodes batches of texts. A token's id is its rank, and the lowest-ranked pair is merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.n_ids = max(ranks.values()) + 1
        self._ranks = dict(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self.n_ids)], pa.large_binary()
        )
        self._token_lengths = np.diff(to_byte_buffer(self._tokens)[1])
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * self.n_ids + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE_RANK], np.int32)
        self._cache: dict[bytes, bytes] = {}

    @staticmethod
    def from_file(path: str | None = None) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. Defaults to the rank file in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the path of a rank file, or set TOKENIZER_DIR to the folder of {DEFAULT_RANKS_FILE}"
            )
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .split()
        )
        return Tokenizer(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        data, text_offsets = to_byte_buffer(texts)
        piece_offsets = find_piece_offsets(data, text_offsets)
        pieces = from_byte_buffer(data, piece_offsets).dictionary_encode()
        encoded_pieces = self._encode_pieces(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = to_byte_buffer(
            pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)] // 4,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids to the bytes of each text. Out-of-vocabulary ids are skipped."""
        data, token_offsets = to_byte_buffer(
            self._tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= self.n_ids)))
        )
        return from_byte_buffer(data, token_offsets[offsets])

    def byte_offsets(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each token within its text."""
        starts = lengths_to_offsets(self._token_lengths[ids])
        return (starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        )

    def _encode_pieces(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each piece, serialised as int32 bytes."""
        if len(self._cache) > CACHED_PIECES:
            self._cache.clear()
        cache = self._cache
        long_piece_ids = {}
        pieces_by_length = defaultdict(list)
        cached_ids = list(map(cache.get, pieces))
        for piece in [piece for piece, ids in zip(pieces, cached_ids) if ids is None]:
            if piece in self._ranks:
                cache[piece] = np.int32(self._ranks[piece]).tobytes()
            elif len(piece) <= SHORT_PIECE_BYTES:
                pieces_by_length[len(piece)].append(piece)
            else:
                long_piece_ids[piece] = self._merge_long(piece)
        cache.update(self._merge_short(pieces_by_length))
        return [
            ids or cache.get(piece) or long_piece_ids[piece]
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _merge_short(
        self, pieces_by_length: Mapping[int, list[bytes]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Merge short pieces in vectorised passes, longest first, and yield each piece with its token ids.

        Each pass applies one merge to all pieces of ``length`` tokens. Pieces with no mergeable pair are yielded;
        the rest are now one token shorter and carry over to the next pass.
        """
        max_length = max(pieces_by_length, default=0)
        pieces = np.zeros(0, object)
        rows = np.zeros((0, max_length), np.int32)
        for length in range(max_length, 1, -1):
            new_pieces = pieces_by_length.get(length, [])
            pieces = np.concatenate([pieces, np.array(new_pieces, object)])
            rows = np.vstack(
                [
                    rows,
                    self._byte_ids[
                        np.frombuffer(b"".join(new_pieces), np.uint8)
                    ].reshape(-1, length),
                ]
            )
            pairs = rows[:, :-1].astype(np.int64) * self.n_ids + rows[:, 1:]
            ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            best_index = ranks.argmin(axis=1, keepdims=True)
            merged_ids = np.take_along_axis(ranks, best_index, axis=1)
            done = merged_ids[:, 0] == NO_MERGE_RANK
            yield from zip(
                pieces[done].tolist(), rows[done].view(f"V{4 * length}")[:, 0].tolist()
            )
            pieces = pieces[~done]
            rows = rows[~done]
            best_index = best_index[~done]
            merged_ids = merged_ids[~done]
            rows = np.where(
                np.arange(length - 1) < best_index, rows[:, :-1], rows[:, 1:]
            )
            np.put_along_axis(rows, best_index, merged_ids, axis=1)

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one piece using a min-heap of candidate pairs.

        ``ends[start]`` is the end offset of the token at ``start``, or 0 once it is merged into the previous token.
        """
        size, ranks, heap = len(piece), self._ranks, []
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))

        def push_pair(start: int) -> None:
            if (
                start >= 0
                and (end := ends[ends[start]])
                and (rank := ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], previous[end] = end, 0, start
                push_pair(previous[start])
                push_pair(start)
        return np.array(
            [ranks[piece[start:end]] for start, end in enumerate(ends) if end], np.int32
        ).tobytes()


def encode(
    documents: DataFrame, tokenizer: Tokenizer, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and ``token_offsets`` (the byte offset of each token).

    Null text produces no tokens, and long text is never truncated. No special tokens are added, and any that appear in
    the input are encoded as ordinary text. With ``round_trip``, the ``decoded`` bytes are added in the same pass.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    fields = {"token_ids": "array<int>", "token_offsets": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer_bc.value.encode(texts)
        columns = [
            to_list_array(ids, offsets),
            to_list_array(tokenizer_bc.value.byte_offsets(ids, offsets), offsets),
        ]
        decoded = [tokenizer_bc.value.decode(ids, offsets)] if round_trip else []
        return pa.StructArray.from_arrays(columns + decoded, list(fields))

    return_type = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"
    encoded_df = documents.withColumn(
        "token_ids", map_text_column(documents, encode_batch, return_type)
    )
    return encoded_df.withColumns({name: encoded_df.token_ids[name] for name in fields})


def decode(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists, null ids and unknown ids produce no bytes."""
    prepare_workers(rows)
    tokenizer_bc = rows.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        return tokenizer_bc.value.decode(
            token_ids.flatten().fill_null(-1).to_numpy(), offsets
        )

    return rows.withColumn("decoded", decode_batch("token_ids"))
