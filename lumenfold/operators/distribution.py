"""Join and partitioning strategies: size-checked broadcasts, salted joins and repartitioning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lumenfold.sources.storage import checkpoint

ROWS_PER_SALT = 512
MAX_SALTED_KEYS = 10_000
# A file that matches more rows than this is worth replicating across tasks.
ROWS_PER_FILE = 4_096
BYTES_PER_ROW = 16
BYTES_PER_VALUE = 8
REPARTITION_BYTES_PER_CORE = 128 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join possibly skewed ``rows`` with a ``lookup_df`` that has few rows per key.

    The lookup table is broadcast if it fits the session's broadcast threshold; otherwise the join is salted. The size
    of compressed files understates the in-memory size, so the table's rows are measured too.
    """
    if _estimate_plan_bytes(lookup_df) <= _get_broadcast_threshold(
        lookup_df
    ) and _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, row_key, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_key: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that spreads the ``rows`` of each hot key, including null, across several tasks.

    The salt is a hash of ``row_key``, and matching ``lookup_df`` rows are replicated for each salt. Only the most
    frequent keys are salted, which bounds the hot-key broadcast; all other keys join normally, so no row is lost.
    The keys of ``rows`` are scanned twice, so persist the input if it is expensive to compute.
    """
    hot_keys = _find_hot_keys(rows, key, ROWS_PER_SALT)
    replicated_df = _replicate_per_salt(lookup_df, key, hot_keys).hint("merge")
    return (
        _assign_salts(rows, key, row_key, hot_keys)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    salt_counts = rows.groupBy(col(key).alias("_hot_key")).agg(
        expr(f"int(ceil(count(*) / {rows_per_salt})) AS _salts")
    )
    return (
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), "_hot_key")
        .limit(MAX_SALTED_KEYS)
    )


def _assign_salts(
    rows: DataFrame, key: str, row_key: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return _with_salt(
        rows, key, hot_keys, f"pmod(hash({', '.join(row_key)}), coalesce(_salts, 1))"
    )


def _replicate_per_salt(
    lookup_df: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    return _with_salt(
        lookup_df, key, hot_keys, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )


def _with_salt(frame: DataFrame, key: str, hot_keys: DataFrame, salt: str) -> DataFrame:
    joined = frame.join(broadcast(hot_keys), expr(f"{key} <=> _hot_key"), "left")
    return joined.withColumn("_salt", expr(salt)).drop("_hot_key", "_salts")


def join_without_content_shuffle(
    files: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Join ``files`` with a computed ``lookup_df`` that has at most a few narrow rows per ``key``.

    File content is not shuffled if the files are bucketed by the key or the lookup table fits the broadcast threshold.
    Its size is measured up front, since adaptive query execution would only learn it after shuffling the content.
    If it is too large, each task builds a hash table of the rows for its own files, so content is never sorted.
    """
    return _join_bucketed(files, checkpoint(lookup_df), key)


def _join_bucketed(files: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    if _fits_broadcast(lookup_df):
        return files.join(broadcast(lookup_df), key)
    return files.join(
        lookup_df.join(files.select(key).hint("merge"), key, "left_semi").hint(
            "shuffle_hash"
        ),
        key,
    )


def join_files(
    rows: DataFrame,
    files: DataFrame,
    key: str,
    row_key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner join ``rows`` with ``files`` and apply ``transform`` to each file, moving the rows rather than the files.

    A file's rows are collected into one bounded array, so the file is transformed once for all of them and avoids a
    shuffle as in ``join_without_content_shuffle``. Only files with thousands of rows are replicated across tasks,
    which split those rows between them.
    """
    spark = rows.sparkSession
    rows = rows.filter(col(key).isNotNull())
    hot_keys_arrow = _find_hot_keys(rows, key, ROWS_PER_FILE).toArrow()
    hot_keys = spark.createDataFrame(hot_keys_arrow)
    is_hot = col(key).isin(hot_keys_arrow["_hot_key"].to_pylist())
    salted_df = _assign_salts(
        rows.selectExpr(key, f"struct(* EXCEPT ({key})) AS _row", *row_key),
        key,
        row_key,
        hot_keys,
    )
    # Batching bounds the array size for frequent keys that are not among the salted ones.
    batch_id = expr(
        f"row_number() OVER (PARTITION BY {key}, _salt ORDER BY {', '.join(row_key)}) div {2 * ROWS_PER_FILE}"
    )
    batches = (
        salted_df.withColumn("_lot", batch_id)
        .groupBy(key, "_salt", "_lot")
        .agg(collect_list("_row").alias("_rows"))
    )
    batches = checkpoint(batches.drop("_lot"))
    joined = _join_bucketed(files, batches.filter(~is_hot), key)
    if hot_keys_arrow.num_rows:
        n_partitions = sum(hot_keys_arrow["_salts"].to_pylist())
        replicated_files = _replicate_per_salt(
            files.filter(is_hot), key, hot_keys
        ).repartition(n_partitions, key, "_salt")
        hot_batches = (
            batches.filter(is_hot)
            .repartition(n_partitions, key, "_salt")
            .hint("shuffle_hash")
        )
        joined = joined.unionByName(replicated_files.join(hot_batches, [key, "_salt"]))
    return transform(joined).selectExpr(
        key, "inline_outer(_rows)", f"* EXCEPT ({key}, _salt, _rows)"
    )


def prefilter_files(files: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``files`` with ``keys_df`` on ``key``, or return them unfiltered if that would shuffle file content."""
    keys = keys_df.select(key).distinct()
    if "content" not in files.columns:
        return files.join(keys, key, "left_semi")
    keys = checkpoint(keys)
    return (
        files.join(broadcast(keys), key, "left_semi")
        if _fits_broadcast(keys)
        else files
    )


def _fits_broadcast(frame: DataFrame) -> bool:
    row_sizes = frame.select(struct("*").alias("row")).select(
        _estimate_value_bytes(col("row"), frame.schema).alias("n_bytes")
    )
    return (
        row_sizes.selectExpr(f"sum(n_bytes + {BYTES_PER_ROW})").first()[0] or 0
    ) <= _get_broadcast_threshold(frame)


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size as a fixed-size slot plus any variable-length payload."""
    zero = lit(0).cast("long")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType():
            payload_bytes = aggregate(
                value,
                zero,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            payload_bytes = _estimate_value_bytes(
                map_entries(value), ArrayType(entry_type)
            )
        case _:
            payload_bytes = zero
    return coalesce(payload_bytes, zero) + BYTES_PER_VALUE


def repartition_if_small(
    frame: DataFrame, key: str, bytes_per_core: int = REPARTITION_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Streams are returned unchanged, as are inputs with at least one file or ``bytes_per_core`` bytes per core.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if (
        frame.isStreaming
        or _estimate_plan_bytes(frame) >= cores * bytes_per_core
        or len(frame.inputFiles()) >= cores
    ):
        return frame
    return frame.repartition(cores, key)


def _estimate_plan_bytes(frame: DataFrame) -> int:
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(frame: DataFrame) -> int:
    return frame.sparkSession._jconf.autoBroadcastJoinThreshold()
