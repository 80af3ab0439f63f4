"""Five-stage pipeline that turns raw documents into clean token sequences.

Each stage takes the session, the output of the previous stage, and the directory of the other input tables. Unused
columns are passed through. Null or empty text is never flagged as toxic, near-duplicate, contaminated or containing
secrets, so its row is kept and produces no tokens. Rows with a null id are evaluated on their text like any other,
and repeated rows count as duplicates. Empty input produces empty output.
Every stage processes the full text, without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, struct

from lumenfold.llm import bpe, decontamination, jaccard_join, secret_scan, toxicity
from lumenfold.llm.queries import read_table, read_training_labels
from lumenfold.llm.staging import ScratchSpace, stage
from lumenfold.llm.starter_findings import generate_synthetic_findings


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the input documents and drop those it flags as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and set ``n_chars`` to the length of the redacted text. No documents are dropped."""
    redacted = secret_scan.redact_secrets(
        docs, secret_scan.fit_forest(generate_synthetic_findings(spark)), "source"
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``token_offsets``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text)."""
    encoded = bpe.encode(
        docs.select(struct("*").alias("row"), "text"),
        bpe.Tokenizer.from_file(),
        round_trip=True,
    )
    token_columns = {
        "token_ids": col("token_ids"),
        "token_offsets": col("token_offsets"),
        "n_tokens": size("token_ids").cast("long"),
        "lossless": expr("decoded = binary(coalesce(text, ''))"),
    }
    columns = {name: encoded.row[name] for name in docs.columns} | token_columns
    return encoded.select(*(column.alias(name) for name, column in columns.items()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_transform) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, transform in cleaning_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir), final_name)
