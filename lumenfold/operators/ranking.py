"""Skew-resistant top-k, row numbering and running aggregates that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

HASH_BLOCK_BITS = 10
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates that merge the aggregate over preceding blocks with the aggregate over preceding rows in the same block.
COMBINERS = {
    "sum": "coalesce(_carried{0}, 0) + coalesce(_inside{0}, 0)",
    "max": "greatest(_carried{0}, _inside{0})",
}


def top_k(
    df: DataFrame, k: int, *, largest: Sequence[str] = (), smallest: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``ranking``. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*map(desc, largest), *smallest).limit(k)
    order = ", ".join([*(f"{column} DESC" for column in largest), *smallest])
    return top_df.selectExpr(
        "*", f"bigint(row_number() OVER (ORDER BY {order})) AS ranking"
    )


def top_k_per_group(
    df: DataFrame, k: int, groups: Sequence[str], order: str
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``ranking``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    ranked_df = df.selectExpr(
        "*",
        f"row_number() OVER ({_partition_by_clause(groups)} ORDER BY {order}) AS ranking",
    )
    return ranked_df.filter(f"ranking <= {k}").withColumn(
        "ranking", expr("bigint(ranking)")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version``."""
    return top_k_per_group(df, 1, keys, f"{version} DESC").drop("ranking")


def with_running_aggregate(
    df: DataFrame,
    aggregate: str,
    value: str | Mapping[str, str],
    *,
    groups: Sequence[str] = (),
    order: str,
    block: str,
) -> DataFrame:
    """Add the sum or max of ``value`` over the group's preceding rows (``before``) and all its rows (``overall``).

    A plain window sorts each group in a single task. Instead, ``block``, an expression that must be non-decreasing in
    ``order``, splits each group into ranges that are sorted in parallel; only one subtotal row per block is combined
    across the group. The group and order columns must not be null. If ``value`` maps names to expressions, the added
    columns are ``before_<name>`` and ``overall_<name>``.
    """
    exprs_by_suffix = (
        {"": value}
        if isinstance(value, str)
        else {f"_{name}": sql for name, sql in value.items()}
    )

    def render_exprs(template: str) -> list[str]:
        return [template.format(suffix, sql) for suffix, sql in exprs_by_suffix.items()]

    keys = [*groups, "_block"]
    # A non-nullable block key avoids an inferred null filter on one join side, so both sides reuse the input's shuffle.
    blocked_df = df.withColumn("_block", expr(f"coalesce({block}, 0)"))
    subtotals_df = blocked_df.groupBy(*keys).agg(
        *map(expr, render_exprs(f"{aggregate}({{1}}) AS _subtotal{{0}}"))
    )
    block_prefixes_df = subtotals_df.selectExpr(
        *keys,
        *render_exprs(
            f"{aggregate}(_subtotal{{0}}) OVER ({_partition_by_clause(groups)} ORDER BY _block {PRECEDING_ROWS_FRAME}) _carried{{0}}"
        ),
        *render_exprs(
            f"{aggregate}(_subtotal{{0}}) OVER ({_partition_by_clause(groups)}) AS overall{{0}}"
        ),
    )
    within_block_exprs = render_exprs(
        f"{aggregate}({{1}}) OVER ({_partition_by_clause(keys)} ORDER BY {order} {PRECEDING_ROWS_FRAME}) AS _inside{{0}}"
    )
    # The window already partitions and sorts these rows by block, so a sort-merge join adds no shuffle or sort for them.
    joined_df = blocked_df.selectExpr("*", *within_block_exprs).join(
        block_prefixes_df.hint("merge"), keys
    )
    temp_columns = ", ".join(["_block", *render_exprs("_carried{0}, _inside{0}")])
    return joined_df.selectExpr(
        f"* EXCEPT ({temp_columns})",
        *render_exprs(f"{COMBINERS[aggregate]} AS before{{0}}"),
    )


def with_shuffled_position(
    df: DataFrame, hash_sql: str, *, groups: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 0-based row position within each group when ordered by the 64-bit hash ``hash_sql``."""
    numbered_df = with_running_aggregate(
        df.withColumn("_draw", expr(hash_sql)),
        "sum",
        "1",
        groups=groups,
        order=", ".join(["_draw", *row_key]),
        block=hash_block_sql("_draw"),
    )
    return numbered_df.withColumnRenamed("before", "place").drop("_draw", "overall")


def hash_block_sql(hash_sql: str) -> str:
    """Return a ``block`` expression for ``with_running_aggregate`` that splits 64-bit hashes into 1,024 equal ranges."""
    return f"shiftright({hash_sql}, {64 - HASH_BLOCK_BITS})"


def magnitude_block_sql(value: str) -> str:
    """Return a log-scale ``block`` expression for ``with_running_aggregate``, with bins about 0.4% of the value wide."""
    return f"floor(signum({value}) * log1p(abs(double({value}))) * 256)"


def _partition_by_clause(groups: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(groups)}" if groups else ""
