"""Shared runner for all per-file Python functions: a single ``mapInArrow`` stage with bounded output batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumenfold.session import ship_package, use_small_arrow_batches

Record = Mapping[str, Any]

OUTPUT_BATCH_BYTES = 4 << 20
ROWS_PER_CONVERSION = 32


def map_rows(
    frame: DataFrame,
    row_fn: Callable[[Record], Record],
    *,
    inputs: Sequence[str],
    outputs: str,
    keep: Sequence[str],
    finish: Callable[[list[Record]], list[Record]] = list,
) -> DataFrame:
    """Apply ``row_fn`` to each row's ``inputs`` and return the ``keep`` columns plus ``outputs`` (a DDL schema).

    Output fields that ``row_fn`` omits are null. A batch of small files can grow a thousandfold when decoded to
    tensors, so results are flushed as soon as they fill an output batch rather than once per input batch.
    ``finish`` can post-process each output batch before it is emitted.
    """
    ship_package(frame.sparkSession)
    use_small_arrow_batches(frame.sparkSession)
    output_schema = StructType.fromDDL(outputs)
    arrow_schema = to_arrow_schema(output_schema)
    inputs, keep = list(inputs), [
        column for column in keep if column not in output_schema.names
    ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for results in _chunk_records(
                map(row_fn, iter_records(batch.select(inputs)))
            ):
                passthrough = batch.slice(offset, len(results)).select(keep)
                computed = pa.RecordBatch.from_pylist(
                    finish(results), schema=arrow_schema
                )
                yield pa.RecordBatch.from_arrays(
                    passthrough.columns + computed.columns, keep + arrow_schema.names
                )
                offset += len(results)

    source = frame.select(*dict.fromkeys(keep + inputs))
    return source.mapInArrow(
        process_batches,
        StructType([source.schema[column] for column in keep] + output_schema.fields),
    )


def iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    """Yield a batch's rows as dicts, converting in small slices to avoid holding a second full copy in memory."""
    for start in range(0, len(batch), ROWS_PER_CONVERSION):
        yield from batch.slice(start, ROWS_PER_CONVERSION).to_pylist()


def _chunk_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    chunk, n_bytes = [], 0
    for record in records:
        chunk.append(record)
        n_bytes += _estimate_payload_bytes(record.values())
        if n_bytes >= OUTPUT_BATCH_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def _estimate_payload_bytes(values: Iterable) -> int:
    """Sum the byte sizes of all ``bytes`` and NumPy array values, recursing into dicts and lists."""
    total = 0
    for value in values:
        if isinstance(value, (bytes, np.ndarray)):
            total += memoryview(value).nbytes
        elif isinstance(value, (dict, list)):
            total += _estimate_payload_bytes(
                value.values() if isinstance(value, dict) else value
            )
    return total
