"""Partitioned Parquet datasets that preserve partition values exactly.

Spark stores a partition value only in the directory name, which turns empty strings into null and cannot hold long
strings. So only rows with path-safe values go in the usual ``key=value`` directories, under ``plain_keys=true``.
The few remaining rows store their values in the data files, under ``plain_keys=false``. A filter on a partition key
scans the matching directories plus that fallback partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType, StringType, StructType

from lumenfold.sources.storage import Folder
from lumenfold.sources.versions import publish

# Printable ASCII that fits in a directory name even when fully escaped, and is not Spark's null partition marker.
SAFE_PARTITION_VALUE_PATTERN = r"^(?!__HIVE_DEFAULT_PARTITION__\z)[ -~]{1,64}\z"


def publish_partitioned(df: DataFrame, location: str, keys: Sequence[str]) -> str:
    """Write the next version of an output as Parquet, optionally partitioned by string or integer columns."""
    if not keys:
        return publish(df, location)
    column_types = {field.name: field.dataType for field in df.schema}
    if invalid_keys := [
        key
        for key in keys
        if not isinstance(column_types.get(key), (StringType, IntegralType))
    ]:
        raise ValueError(
            f"only text and integer columns can be partition keys, not {', '.join(invalid_keys)}"
        )
    is_path_safe = " AND ".join(
        f"coalesce(string({key}) RLIKE r'{SAFE_PARTITION_VALUE_PATTERN}', true)"
        for key in keys
    )
    exact_keys_expr = f"if(plain_keys, NULL, struct({', '.join(keys)})) AS exact_keys"
    flagged = df.selectExpr("*", f"{is_path_safe} AS plain_keys", exact_keys_expr)
    sanitized = flagged.withColumns(
        {key: expr(f"if(plain_keys, {key}, NULL)") for key in keys}
    )
    # Rebalancing coalesces a small partition into one file and splits a skewed one across many tasks.
    return publish(
        sanitized.hint("rebalance", "plain_keys", *keys),
        location,
        partitionBy=["plain_keys", *keys],
    )


def get_partition_keys(spark: SparkSession, path: str) -> list[str]:
    """Return a version's partition keys, or an empty list if it has no rows or is any other kind of dataset."""
    partition_dirs = Folder(spark, path).names("plain_keys=*")
    if not partition_dirs:
        return []
    partition_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{path}/{partition_dirs[0]}"
    )
    return partition_df.schema["exact_keys"].dataType.names


def read_partitioned(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a version written by ``publish_partitioned`` with its original values, or any plain Parquet dataset."""
    keys = get_partition_keys(spark, path)
    if not keys:
        return spark.read.schema(schema).parquet(path)
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    key_schema = StructType([declared_schema[key] for key in keys])
    reader = spark.read.schema(
        StructType([*declared_schema])
        .add("exact_keys", key_schema)
        .add("plain_keys", "boolean")
    )
    df = reader.parquet(path)
    fallback_df = df.filter("NOT plain_keys").withColumns(
        {key: col("exact_keys")[key] for key in keys}
    )
    return (
        df.filter("plain_keys").unionByName(fallback_df).select(declared_schema.names)
    )
