"""Filters on computed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and keep the rows where it is not null, evaluating it only once.

    Predicate pushdown inlines the whole expression into a plain filter, so every row would be parsed at least
    twice. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, explode(array(value))).filter(f"{name} IS NOT NULL")
