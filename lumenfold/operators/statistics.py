"""Histograms and exact medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lumenfold.operators.ranking import magnitude_block_sql, with_running_aggregate


def value_range(df: DataFrame, value_col: str) -> Column:
    """Return a scalar subquery for the ``low`` and ``high`` histogram bounds of a column.

    If min equals max, each bound is widened by 0.5 and ``is_flat`` is set. With no values, the bounds are 0 and 1.
    """
    is_constant = f"min({value_col}) = max({value_col})"
    return df.selectExpr(
        f"""struct(coalesce(min({value_col}) - if({is_constant}, 0.5D, 0), 0) AS low,
                   coalesce(max({value_col}) + if({is_constant}, 0.5D, 0), 1) AS high,
                   {is_constant} AS is_flat)"""
    ).scalar()


def bin_index(value_col: str, bounds_col: str, n_bins: int | str) -> Column:
    """Return a value's bin index, given a ``value_range`` column: the number of inner edges at or below the value.

    Counting edges assigns a value that lies exactly on an edge to the bin starting there. Dividing by the bin
    width (as ``width_bucket`` does) can misassign it because of floating-point rounding.
    """
    return expr(
        f"size(filter(sequence(1, {n_bins}), i -> i < {n_bins} AND {_bin_edge_sql('i', bounds_col, n_bins)} <= {value_col}))"
    )


def histogram(
    df: DataFrame, value: Column, bin_counts: Sequence[int] = (20,)
) -> DataFrame:
    """Compute equal-width histograms of the non-null values as ``n_bins, bin, lo, hi, n``, including empty bins.

    Bins are half-open intervals ``[lo, hi)``, except for the last, which includes its upper edge.
    """
    values = df.select(value.alias("value")).filter("value IS NOT NULL")
    bounds = value_range(values, "value").alias("ends")
    exploded_n_bins = expr(
        f"explode(array({', '.join(f'{count}L' for count in bin_counts)})) AS n_bins"
    )
    binned_counts = (
        values.groupBy("value")
        .count()
        .select("*", bounds, exploded_n_bins)
        .select("n_bins", bin_index("value", "ends", "n_bins").alias("bin"), "count")
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(exploded_n_bins)
    zero_counts = zero_counts.selectExpr(
        "n_bins", "explode(sequence(0, n_bins - 1)) AS bin", "0 AS count"
    )
    return (
        binned_counts.union(zero_counts)
        .groupBy("n_bins", "bin")
        .agg(expr("sum(count) AS n"))
        .select("*", bounds)
        .selectExpr(
            "n_bins",
            "bin",
            f"{_bin_edge_sql('bin', 'ends', 'n_bins')} AS lo",
            f"if(bin + 1 = n_bins, ends.high, {_bin_edge_sql('(bin + 1)', 'ends', 'n_bins')}) AS hi",
            "n",
        )
    )


def mark_middle_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Given a ``count`` per distinct ``value``, add ``is_middle`` to flag the values whose mean is the group median.

    Using pre-aggregated counts reduces a skewed group before the shuffle, and no single task holds the whole group.
    """
    cumulative = with_running_aggregate(
        counts,
        "sum",
        "count",
        groups=group_cols,
        order="value",
        block=magnitude_block_sql("value"),
    )
    return cumulative.selectExpr(
        "* EXCEPT (before, overall)",
        "2 * before <= overall AND overall <= 2 * (before + count) AS is_middle",
    )


def _bin_edge_sql(index: str, bounds_col: str, n_bins: int | str) -> str:
    return f"{index} * (({bounds_col}.high - {bounds_col}.low) / {n_bins}) + {bounds_col}.low"
