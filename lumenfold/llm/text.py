"""Vectorized byte access, tokenization and hashing for text batches, and Arrow helpers to process them in Python."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumenfold.llm.arrays import HASH_BASE, mix64, lengths_to_offsets, concat_ranges
from lumenfold.session import ship_package, use_small_arrow_batches

BATCH_BYTES = 2 << 20
BYTES_PER_ROW = 32

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
SPACE_BYTE = ord(" ")
ASCII_PUNCTUATION_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
)
FULL_WIDTH_PUNCTUATION_MASK = np.array(
    [not chr(0xFF00 + offset).isalnum() for offset in range(128)]
)
# Half-open code point ranges for Thai and Lao, Myanmar, Khmer, kana, and three ranges of CJK ideographs.
UNSPACED_SCRIPT_RANGES = (
    *((0x0E00, 0x0F00), (0x1000, 0x1080), (0x1780, 0x1800), (0x3040, 0x3100)),
    *((0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x40000)),
)


class TokenizedTexts(NamedTuple):
    """A flat array of the tokens in a batch of texts, with the offset at which each text's tokens start."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offset. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing only ASCII letters."""
    return _split_on_whitespace(pc.ascii_lower(texts.fill_null("")))


def tokenize_without_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, dropping ASCII, Latin-1, general, CJK and full-width punctuation."""
    data, offsets = to_byte_buffer(_lowercase(texts))
    data = np.frombuffer(
        bytearray(data).translate(ASCII_PUNCTUATION_TO_SPACES), np.uint8
    )
    char_starts = np.flatnonzero(data >= 0xC2)
    prefixes = (data[char_starts].astype(np.int32) << 8) | data[char_starts + 1]
    data[char_starts[data[char_starts] == 0xC2, None] + np.arange(2)] = SPACE_BYTE
    full_width = char_starts[np.isin(prefixes, (0xEFBC, 0xEFBD))]
    full_width_punct = full_width[
        FULL_WIDTH_PUNCTUATION_MASK[
            (data[full_width + 1] & 1) << 6 | data[full_width + 2] & 0x3F
        ]
    ]
    data[
        np.append(
            char_starts[np.isin(prefixes, (0xE280, 0xE281, 0xE380))], full_width_punct
        )[:, None]
        + np.arange(3)
    ] = SPACE_BYTE
    return _split_on_whitespace(from_byte_buffer(data, offsets, pa.string()))


def split_unspaced_scripts(tokens: TokenizedTexts) -> TokenizedTexts:
    """Split text in scripts that are written without spaces into single-character tokens."""
    data, offsets = to_byte_buffer(tokens.values)
    char_starts = np.flatnonzero(data >= 0xE0)
    # The first two UTF-8 bytes determine the code point to within 64, or to within 4,096 for a four-byte character.
    is_four_byte = data[char_starts] >= 0xF0
    code_points = (
        (data[char_starts].astype(np.int64) & 0x0F) << 6 | data[char_starts + 1] & 0x3F
    ) << np.where(is_four_byte, 12, 6)
    is_unspaced = (
        np.searchsorted(np.ravel(UNSPACED_SCRIPT_RANGES), code_points, "right") % 2 == 1
    )
    if not is_unspaced.any():
        return tokens
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[char_starts[is_unspaced]] = is_boundary[
        (char_starts + 3 + is_four_byte)[is_unspaced]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts(
        from_byte_buffer(data, boundaries, pa.string()),
        np.searchsorted(boundaries, offsets[tokens.offsets]),
    )


def _lowercase(texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.binary()).fill_null(b"")
    try:
        return pc.utf8_lower(raw.cast(pa.string()))
    except pa.ArrowInvalid:
        return pc.utf8_lower(
            pa.array([text.decode(errors="replace") for text in raw.to_pylist()])
        )


def _split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    return TokenizedTexts(
        parts.values.filter(is_word),
        offsets - np.searchsorted(np.flatnonzero(~is_word), offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return hash_slices(*to_byte_buffer(strings))


def hash_slices(data: np.ndarray, offsets: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute a 63-bit hash of each byte slice between consecutive offsets, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    starts, lengths = offsets[:-1], np.diff(offsets)

    def hash_blocks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
        return mix64(blocks.view(np.int64) + (n_remaining + (seed << 32)) * HASH_BASE)

    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_slices] - 1) >> 3
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_hashes = hash_blocks(
        np.repeat(starts[long_slices], n_extra_blocks) + block_offsets,
        np.repeat(lengths[long_slices], n_extra_blocks) - block_offsets,
    )
    hashes[long_slices] = mix64(
        hashes[long_slices]
        + np.add.reduceat(extra_hashes, lengths_to_offsets(n_extra_blocks)[:-1])
    )
    return hashes


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each batch with the row that brings it to ``target_bytes``."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + BYTES_PER_ROW
        )
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) < len(offsets):
            yield pa.concat_batches([*pending, batch.slice(start, stop - start)])
            pending = []
            remaining_bytes = target_bytes
            start = stop
        if start < len(batch):
            pending.append(batch.slice(start))
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def prepare_workers(df: DataFrame) -> None:
    ship_package(df.sparkSession)
    use_small_arrow_batches(df.sparkSession)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    target_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each ``target_bytes`` of ``text``. It returns a dict of columns with any number of rows."""
    prepare_workers(df)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, target_bytes):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_text_column(
    df: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF that returns one value per row. Other columns stay in the JVM."""
    prepare_workers(df)

    @arrow_udf(return_type)
    def process_texts(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_bytes(
            (pa.record_batch({"text": texts}) for texts in text_arrays), BATCH_BYTES
        ):
            yield func(batch["text"])

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each use of its result.
    return process_texts.asNondeterministic()("text")
