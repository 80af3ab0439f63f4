"""Join verdicts back to their source rows, supporting null or duplicate ids and arbitrary extra columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Secondary join key that distinguishes rows with a duplicate or null id.
TEXT_KEY_SQL = "xxhash64(text) AS text_key"


def join_verdicts(
    documents: DataFrame, verdicts: DataFrame, columns: str = "*"
) -> DataFrame:
    """Left join documents to their verdicts, nesting the document ``columns`` in a ``row`` struct.

    Verdict columns are null for unmatched documents. ``verdicts`` must be unique on ``doc_id, text_key``.
    """
    keyed = documents.selectExpr(
        f"struct({columns}) AS row",
        "bigint(doc_id) AS row_id",
        "xxhash64(text) AS row_key",
    )
    return keyed.join(
        verdicts, expr("row_id <=> doc_id AND row_key = text_key"), "left"
    ).drop("row_id", "row_key")
