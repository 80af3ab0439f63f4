"""Pre-shuffled shards of token sequences, stored in training order.

Documents are tokenized in id order, each followed by a separator, and the resulting stream is split into fixed-length
sequences. A keyed permutation assigns each sequence a *slot* (its position in the training order) without a sort or
lookup table. Each slot range is written as a file of fixed-size records, so a trainer can read sequentially and
resume with a single seek.

    shard-00000000.bin ...  raw little-endian token ids
    index/                  Parquet index mapping each segment of a slot to its source document
    manifest.json           shard layout; written last, so it also serves as the commit marker
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    expr,
    format_string,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from lumenfold.llm.arrays import to_list_array, mix64
from lumenfold.llm.bpe import Tokenizer
from lumenfold.llm.staging import (
    ScratchSpace,
    sort_globally,
    with_global_offset,
    write_table,
)
from lumenfold.llm.text import (
    BATCH_BYTES,
    rebatch_by_bytes,
    prepare_workers,
    from_byte_buffer,
)
from lumenfold.sources.folders import ROOT_COLUMN, read_file_range, write_files
from lumenfold.sources.storage import Folder

FEISTEL_ROUNDS = 8
SHARD_NAME_TEMPLATE = "shard-%08d.bin"


@dataclass(frozen=True)
class ShardManifest:
    """Layout of a sharded dataset. ``separator`` terminates every document and pads the last sequence."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    token_bytes: int
    separator: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes


def permute(
    values: np.ndarray, size: int, key: str, *, inverse: bool = False
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)``, or its inverse, to ``values``.

    Uses a Feistel network over the smallest even bit width that covers the range. Out-of-range results are permuted
    again until they are in range (cycle-walking), which takes fewer than four iterations on average.
    """
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * FEISTEL_ROUNDS), "<i8"
    )
    results = np.array(values, np.int64)
    pending = np.arange(len(values))
    if ((results < 0) | (results >= size)).any():
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    while len(pending):
        left = results[pending] >> half_bits
        right = results[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        results[pending] = (right << half_bits) | left
        pending = pending[results[pending] >= size]
    return results


def write_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    location: str,
    *,
    key: str = "epoch-0",
    sequence_length: int = 2_048,
    shard_sequences: int = 4_096,
    n_passes: int = 4,
) -> ShardManifest:
    """Tokenize all ``doc_id, text`` rows and write them as shards to the new folder ``location``.

    The same rows always produce byte-identical shards: null ids sort last, and ties are broken by text hash. Rows are
    not deduplicated. A null or empty text produces only the separator (the first id after the vocabulary), and a long
    text spans as many sequences as needed. The stream is split and permuted once. The shards are then written in
    ``n_passes`` ranges, each of which reads and shuffles only its own share of the tokens.
    """
    if min(sequence_length, shard_sequences, n_passes) < 1:
        raise ValueError(
            "the sequence length, the sequences per shard and the passes must be at least 1"
        )
    spark = documents.sparkSession
    folder = Folder(spark, location)
    if folder.names("*"):
        raise FileExistsError(f"{location} is not empty")
    token_bytes = 2 if tokenizer.n_ids < 1 << 16 else 4
    with ScratchSpace(spark, "token-stretches") as scratch:
        with ScratchSpace(spark, "token-stream") as stream_scratch:
            stream, n_tokens = with_global_offset(
                stream_scratch.stage(
                    _encode_documents(documents, tokenizer, token_bytes)
                ),
                "n_tokens",
            )
            manifest = ShardManifest(
                n_tokens,
                sequence_length,
                shard_sequences,
                token_bytes,
                tokenizer.n_ids,
                key,
            )
            shards_per_pass = max(math.ceil(manifest.n_shards / n_passes), 1)
            bucketed = _split_into_segments(stream, manifest).withColumn(
                "first_shard", expr(f"shard - shard % {shards_per_pass}")
            )
            segments = write_table(bucketed, scratch.new_location(), ["first_shard"])
        write_table(segments.drop("tokens", "first_shard"), f"{location}/index")
        for first_shard in range(0, manifest.n_shards, shards_per_pass):
            pass_segments = segments.filter(
                col("first_shard") == first_shard
            ).withColumn("content", _pad_tokens(manifest))
            pass_segments = pass_segments.repartitionById(
                shards_per_pass, expr(f"int(shard - {first_shard})")
            )
            with_paths = pass_segments.sortWithinPartitions("slot", "start").withColumn(
                "path", format_string(SHARD_NAME_TEMPLATE, "shard")
            )
            scratch.stage(write_files(with_paths, location))
    folder.add_file("manifest.json", json.dumps(asdict(manifest)).encode())
    return manifest


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index: one row per segment of ``n_tokens``, at ``start`` in ``slot`` and ``doc_start`` in ``doc_id``."""
    return spark.read.parquet(f"{location}/index")


def read_sequences(
    spark: SparkSession, location: str, first_slot: int = 0
) -> DataFrame:
    """Read ``slot, token_ids`` from the shard files on the executors, starting at ``first_slot``."""
    folder = Folder(spark, location)
    manifest = ShardManifest(**json.loads(folder.read("manifest.json")))
    slots_per_shard = manifest.shard_sequences
    slots_per_read = max(BATCH_BYTES // manifest.stride, 1)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, content in (
            row
            for batch in batches
            for row in zip(batch["slot"].to_pylist(), batch["content"])
        ):
            if not content.is_valid:
                raise FileNotFoundError(
                    f"{SHARD_NAME_TEMPLATE % (slot // slots_per_shard)} cannot be read"
                )
            token_ids = np.frombuffer(
                content.as_buffer(), f"<u{manifest.token_bytes}"
            ).astype(np.int32)
            sequences = to_list_array(
                token_ids, np.arange(0, len(token_ids) + 1, manifest.sequence_length)
            )
            yield pa.record_batch(
                {"slot": slot + np.arange(len(sequences)), "token_ids": sequences}
            )

    # Avoid spark.range: Spark would estimate the output size from the range and broadcast the result in joins.
    # This DataFrame has no size statistics.
    shard_bounds = spark.createDataFrame(
        [(first_slot // slots_per_shard, manifest.n_shards - 1)], "low long, high long"
    )
    shards = shard_bounds.filter(f"{first_slot} < {manifest.n_sequences}").selectExpr(
        "explode(sequence(low, high)) AS shard"
    )
    slot_ranges = shards.repartitionById(
        max(manifest.n_shards, 1), col("shard").cast("int")
    ).selectExpr(
        "shard",
        f"shard * {slots_per_shard} AS base",
        f"least(base + {slots_per_shard}, {manifest.n_sequences}) AS stop",
    )
    reads = slot_ranges.selectExpr(
        "*",
        f"explode(sequence(greatest(base, {first_slot}), stop - 1, {slots_per_read})) AS slot",
    )
    byte_range_columns = {
        ROOT_COLUMN: lit(folder.uri()),
        "path": format_string(SHARD_NAME_TEMPLATE, "shard"),
        "start": expr("slot - base") * manifest.stride,
        "end": expr(f"least(slot + {slots_per_read}, stop) - base") * manifest.stride,
    }
    contents = reads.withColumns(byte_range_columns).select(
        "slot", read_file_range(spark, "path", "start", "end").alias("content")
    )
    prepare_workers(contents)
    return contents.mapInArrow(decode_batches, "slot long, token_ids array<int>")


def iterate_sequences(
    uri: str, first_slot: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(slot, token_ids)`` starting at ``first_slot``. Intended for training loops; does not use Spark."""
    manifest = read_manifest(uri)
    for shard in range(first_slot // manifest.shard_sequences, manifest.n_shards):
        for slots, sequences in _read_shard(uri, manifest, shard, first_slot):
            yield from zip(slots, sequences)


def read_manifest(uri: str) -> ShardManifest:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{root}/manifest.json") as manifest_file:
        return ShardManifest(**json.loads(manifest_file.read()))


def _encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, token_bytes: int
) -> DataFrame:
    """Encode each document as binary ``tokens``, with its token offset (``place``) in its partition (``part``)."""
    prepare_workers(documents)
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            token_ids = np.insert(
                token_ids, offsets[1:], broadcast_tokenizer.value.n_ids
            ).astype(f"<u{token_bytes}")
            offsets = offsets + np.arange(len(offsets))
            columns = [
                batch["doc_id"],
                batch_offset + offsets[:-1],
                np.diff(offsets),
                from_byte_buffer(token_ids, offsets * token_bytes),
            ]
            yield pa.record_batch(columns, ["doc_id", "place", "n_tokens", "tokens"])
            batch_offset += len(token_ids)

    source = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    ordered = sort_globally(source, asc_nulls_last("doc_id"), xxhash64("text"))
    encoded = ordered.mapInArrow(
        encode_batches, "doc_id long, place long, n_tokens long, tokens binary"
    )
    return encoded.withColumn("part", spark_partition_id())


def _split_into_segments(stream: DataFrame, manifest: ShardManifest) -> DataFrame:
    """Split documents at sequence boundaries and assign each segment its slot and shard."""
    seq_len = manifest.sequence_length
    token_bytes = manifest.token_bytes

    @arrow_udf("long")
    def sequence_to_slot(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequence_ids.to_numpy(), manifest.n_sequences, manifest.key)
        )

    begin = f"greatest(place, s * {seq_len})"
    end = f"least(place + n_tokens, (s + 1) * {seq_len})"
    segment_sql = f"""struct(
        s AS sequence, {begin} % {seq_len} AS start, {begin} - place AS doc_start, {end} - {begin} AS n_tokens,
        substring(tokens, int(({begin} - place) * {token_bytes} + 1), int(({end} - {begin}) * {token_bytes})) AS tokens)"""
    sequence_ids_sql = (
        f"sequence(place div {seq_len}, (place + n_tokens - 1) div {seq_len})"
    )
    segments = stream.selectExpr(
        "doc_id", f"inline(transform({sequence_ids_sql}, s -> {segment_sql}))"
    )
    with_slots = segments.withColumn(
        "slot", sequence_to_slot.asNondeterministic()("sequence")
    )
    return with_slots.withColumn("shard", expr(f"slot div {manifest.shard_sequences}"))


def _pad_tokens(manifest: ShardManifest) -> Column:
    """Return each segment's ``tokens``, padding the stream's last segment with separators to fill its sequence."""
    padding = np.full(
        -manifest.n_tokens % manifest.sequence_length,
        manifest.separator,
        f"<u{manifest.token_bytes}",
    ).tobytes()
    is_last = expr(
        f"sequence * {manifest.sequence_length} + start + n_tokens = {manifest.n_tokens}"
    )
    return when(is_last, concat("tokens", lit(padding))).otherwise(col("tokens"))


def _read_shard(
    uri: str, manifest: ShardManifest, shard: int, first_slot: int
) -> Iterator[tuple[range, np.ndarray]]:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
    base_slot = shard * manifest.shard_sequences
    slots_per_read = max(BATCH_BYTES // manifest.stride, 1)
    slots = range(
        max(base_slot, first_slot),
        min(base_slot + manifest.shard_sequences, manifest.n_sequences),
    )
    with filesystem.open_input_file(
        f"{root}/{SHARD_NAME_TEMPLATE % shard}"
    ) as shard_file:
        for start in range(0, len(slots), slots_per_read):
            batch_slots = slots[start : start + slots_per_read]
            data = shard_file.read_at(
                len(batch_slots) * manifest.stride,
                (batch_slots.start - base_slot) * manifest.stride,
            )
            yield batch_slots, np.frombuffer(data, f"<u{manifest.token_bytes}").reshape(
                len(batch_slots), manifest.sequence_length
            )
