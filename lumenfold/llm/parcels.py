"""Batched shuffles for aggregating and looking up very many small records, such as the n-grams of a corpus.

One Spark row per record would take many times the space of the text. Instead, the corpus is stored in *blocks* of a
few megabytes, one row each, and tables are hash-partitioned into *shards* of similar size. Each block pre-aggregates
its records, so even the hottest key has at most one record per block, and packs each shard's records into a compressed
*message* (the ``parcel`` column). Spark groups the messages by shard; responses return to the blocks the same way.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumenfold.llm.arrays import Columns, hash_rows, is_run_start
from lumenfold.llm.staging import ROW_POSITION_EXPRS, ScratchSpace
from lumenfold.llm.text import ddl_to_arrow_schema, map_text_batches, prepare_workers

MESSAGE_SCHEMA = "target long, sender long, parcel binary"
MESSAGE_ARROW_SCHEMA = pa.schema(
    {"target": pa.int64(), "sender": pa.int64(), "parcel": pa.binary()}
)

Records = tuple[Columns, Columns]
"""The key columns and value columns of a batch of records."""


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds at a time. They do not affect results."""

    block_bytes: int = 6 << 20
    shard_records: int = 1_000_000
    fan_out: int = 256


class BlockTable(NamedTuple):
    """A table of blocks, each row with a unique ``number`` below ``n_numbers``."""

    frame: DataFrame
    n_numbers: int


@dataclass(frozen=True)
class ShuffleRoute:
    """Routes records with ``n_columns`` columns to one of ``n_targets`` blocks or shards.

    A sender emits at most ``fan_out`` messages. With more targets than that, a message covers a range of targets and
    is split again in the next stage. This keeps messages large at any corpus size, at the cost of one extra shuffle
    per factor of ``fan_out``. A target receives its records ordered by sender, then in the order they were sent.
    """

    n_targets: int
    n_columns: int
    fan_out: int

    def targets_of(self, keys: Columns) -> np.ndarray:
        return hash_rows(keys) % self.n_targets

    def send(self, sender: int, targets: np.ndarray, columns: Columns) -> pa.Table:
        return _partition_records(sender, targets, columns, self._spans()[0])

    def deliver(self, messages_df: DataFrame) -> DataFrame:
        """Apply the intermediate shuffle stages, leaving the final grouping by ``target`` to the caller."""
        spans = self._spans()
        for previous_span, span in zip(spans, spans[1:]):
            relay_df = messages_df.withColumn(
                "relay", expr(f"sender div {previous_span // span}")
            )
            messages_df = relay_df.groupBy("target", "relay").applyInArrow(
                self._relay(span), MESSAGE_SCHEMA
            )
        return messages_df

    def receive(self, messages: pa.Table) -> list[np.ndarray]:
        """Unpack one target's messages into record columns."""
        return _unpack_messages(messages, self.n_columns)

    def _relay(self, span: int) -> Callable[[pa.Table], pa.Table]:
        def forward_messages(messages: pa.Table) -> pa.Table:
            *columns, targets = _unpack_messages(messages, self.n_columns + 1)
            return _partition_records(
                messages["relay"][0].as_py(), targets, columns, span
            )

        return forward_messages

    def _spans(self) -> list[int]:
        """Return the number of targets per message in each shuffle stage."""
        n_shuffles = max(1, math.ceil(math.log(self.n_targets, self.fan_out)))
        radix = math.ceil(self.n_targets ** (1 / n_shuffles))
        return [radix**power for power in reversed(range(n_shuffles))]


def pack_columns(columns: Columns) -> bytes:
    """Compress integer columns by byte plane, since high bytes are mostly zero. Sorted columns are delta-encoded."""
    stream = _create_compressor().compressobj()
    header, chunks = [len(columns)], []
    for column in columns:
        is_sorted = bool((column[1:] >= column[:-1]).all())
        encoded = (
            np.concatenate([column[:1], column[1:] - column[:-1]])
            if is_sorted
            else column
        )
        width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        header += [len(column), width, is_sorted]
        planes = np.ascontiguousarray(encoded, "<i8").view(np.uint8)
        for byte in range(width):
            chunks += [
                stream.compress(planes[byte::8].copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([np.array(header, "<u4").tobytes(), *chunks, stream.flush()])


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    n_columns = int.from_bytes(payload[:4], "little")
    header = np.frombuffer(payload, "<u4", 3 * n_columns, 4).reshape(-1, 3).tolist()
    data = zstandard.decompress(
        payload[4 + 12 * n_columns :], sum(n * width for n, width, _ in header) + 1
    )
    columns, offset = [], 0
    for n_rows, width, is_sorted in header:
        planes = np.zeros(8 * n_rows, np.uint8)
        for byte in range(width):
            planes[byte::8] = np.frombuffer(data, np.uint8, n_rows, offset)
            offset += n_rows
        columns.append(planes.view("<i8").cumsum() if is_sorted else planes.view("<i8"))
    return columns


def pack_rows(batch: pa.RecordBatch) -> bytes:
    """Serialise a record batch as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def write_document_blocks(
    documents_df: DataFrame,
    build_row: Callable[[pa.RecordBatch], dict],
    schema: str,
    scratch: ScratchSpace,
    limits: TaskLimits,
) -> tuple[BlockTable, int]:
    """Stage one row per block of documents, numbered in input order. Return the table and a suitable shard count.

    ``build_row`` returns the fields of ``schema`` plus ``n_records``, an estimate of how many records the block sends.
    """

    def to_single_row(batch: pa.RecordBatch) -> dict:
        return {name: [value] for name, value in build_row(batch).items()}

    blocks_df = map_text_batches(
        documents_df, to_single_row, f"{schema}, n_records long", limits.block_bytes
    )
    staged_df = scratch.stage(blocks_df.selectExpr("*", *ROW_POSITION_EXPRS))
    stats = staged_df.selectExpr(
        "max(part) + 1", "max(place) + 1", "count(*)", "sum(n_records)"
    ).first()
    n_partitions, max_partition_blocks, n_blocks, n_records = (
        stat or 1 for stat in stats
    )
    numbered_df = staged_df.selectExpr(
        f"bigint(part) * {max_partition_blocks} + place AS number",
        "* EXCEPT (part, place)",
    )
    n_cores = documents_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_records / limits.shard_records), min(n_blocks, n_cores))
    return BlockTable(numbered_df, n_partitions * max_partition_blocks), n_shards


def aggregate(
    blocks: BlockTable,
    route: ShuffleRoute,
    extract_records: Callable[[dict], Records],
    combine: Callable[[int, Columns], Columns],
) -> DataFrame:
    """Return one row per non-empty shard, with its ``number`` and its combined records packed as ``entries``."""

    def combine_shard(messages: pa.Table) -> pa.Table:
        shard_id = messages["target"][0].as_py()
        return pa.table(
            {
                "number": [shard_id],
                "entries": [pack_columns(combine(shard_id, route.receive(messages)))],
            }
        )

    return (
        _send_to_shards(blocks, route, extract_records)
        .groupBy("target")
        .applyInArrow(combine_shard, "number long, entries binary")
    )


def cogroup_blocks(
    blocks_df: DataFrame,
    messages_df: DataFrame,
    finalize: Callable[[dict, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its messages and apply ``finalize``, which returns the output columns by name."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def finalize_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        return pa.table(finalize(block.to_pylist()[0], messages), schema=arrow_schema)

    return (
        blocks_df.groupBy("number")
        .cogroup(messages_df.groupBy("target"))
        .applyInArrow(finalize_block, schema)
    )


@dataclass(frozen=True)
class ShardLookup:
    """A lookup in which blocks send requests of ``n_asked`` columns to shards and get ``n_replied`` columns for each.

    Responses omit the keys. They arrive in the order the requests were sent, which each block can recompute.
    """

    n_blocks: int
    n_shards: int
    n_asked: int
    n_replied: int
    fan_out: int

    def ask(
        self,
        blocks: BlockTable,
        build_requests: Callable[[dict], Records],
        respond: Callable[..., Columns],
    ) -> DataFrame:
        """Return the response messages. ``respond`` gets the requesting block numbers, then a shard's request columns."""

        def handle_requests(messages: pa.Table) -> pa.Table:
            *requests, block_ids = self._there.receive(messages)
            return self._back.send(
                messages["target"][0].as_py(), block_ids, respond(block_ids, *requests)
            )

        return self._back.deliver(
            self._questions(blocks, build_requests)
            .groupBy("target")
            .applyInArrow(handle_requests, MESSAGE_SCHEMA)
        )

    def consult(
        self,
        blocks: BlockTable,
        extract_keys: Callable[[dict], Columns],
        shards_df: DataFrame,
        lookup: Callable[..., Columns],
    ) -> DataFrame:
        """Return response messages from an ``aggregate`` table. ``lookup`` gets a shard's entries and requested keys."""

        def handle_requests(shard: pa.Table, messages: pa.Table) -> pa.Table:
            if not len(messages):
                return MESSAGE_ARROW_SCHEMA.empty_table()
            *keys, block_ids = self._there.receive(messages)
            defaults = [np.zeros_like(block_ids)] * self.n_replied
            responses = (
                lookup(unpack_columns(shard["entries"][0].as_py()), keys)
                if len(shard)
                else defaults
            )
            return self._back.send(messages["target"][0].as_py(), block_ids, responses)

        grouped_requests = self._questions(
            blocks, lambda block: (extract_keys(block), [])
        ).groupBy("target")
        return self._back.deliver(
            shards_df.groupBy("number")
            .cogroup(grouped_requests)
            .applyInArrow(handle_requests, MESSAGE_SCHEMA)
        )

    def replies(self, messages: pa.Table, keys: Columns) -> list[np.ndarray]:
        """Unpack one block's responses in the order of the ``keys`` it requested."""
        inverse_order = np.empty(len(keys[0]), np.int64)
        inverse_order[_stable_argsort(self._there.targets_of(keys))] = np.arange(
            len(inverse_order)
        )
        return [column[inverse_order] for column in self._back.receive(messages)]

    def _questions(
        self, blocks: BlockTable, build_requests: Callable[[dict], Records]
    ) -> DataFrame:
        def build_tagged_requests(block: dict) -> Records:
            keys, values = build_requests(block)
            return keys, [*values, np.full(len(keys[0]), block["number"])]

        return _send_to_shards(blocks, self._there, build_tagged_requests)

    @property
    def _there(self) -> ShuffleRoute:
        return ShuffleRoute(self.n_shards, self.n_asked + 1, self.fan_out)

    @property
    def _back(self) -> ShuffleRoute:
        return ShuffleRoute(self.n_blocks, self.n_replied, self.fan_out)


@functools.cache
def _create_compressor() -> zstandard.ZstdCompressor:
    """Create a compressor for byte planes, which benefit from entropy coding and long runs; short matches only hurt."""
    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6, window_log=17
    )
    return zstandard.ZstdCompressor(compression_params=params)


def _send_to_shards(
    blocks: BlockTable, route: ShuffleRoute, extract_records: Callable[[dict], Records]
) -> DataFrame:
    """Route each block's records to shards by key hash."""

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            keys, values = extract_records(block)
            yield from route.send(
                block["number"], route.targets_of(keys), [*keys, *values]
            ).to_batches()

    prepare_workers(blocks.frame)
    return route.deliver(blocks.frame.mapInArrow(emit_messages, MESSAGE_SCHEMA))


def _partition_records(
    sender: int, targets: np.ndarray, columns: Columns, span: int
) -> pa.Table:
    """Pack records into one message per non-empty range of ``span`` targets."""
    if span > 1:
        columns, targets = [*columns, targets], targets // span
    order = _stable_argsort(targets)
    targets, *columns = (column[order] for column in (targets, *columns))
    starts = np.flatnonzero(is_run_start(targets))
    payloads = [
        pack_columns([column[start:end] for column in columns])
        for start, end in zip(starts, [*starts[1:], len(order)])
    ]
    return pa.table(
        [targets[starts], [sender] * len(payloads), payloads],
        schema=MESSAGE_ARROW_SCHEMA,
    )


def _unpack_messages(messages: pa.Table, n_columns: int) -> list[np.ndarray]:
    sorted_payloads = messages["parcel"].take(np.argsort(messages["sender"].to_numpy()))
    chunks = [unpack_columns(payload) for payload in sorted_payloads.to_pylist()] or [
        [np.zeros(0, np.int64)] * n_columns
    ]
    return [np.concatenate(column) for column in zip(*chunks)]


def _stable_argsort(targets: np.ndarray) -> np.ndarray:
    return np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
