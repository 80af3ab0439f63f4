"""Queries that run each corpus operator on a directory of Parquet tables, with reference SQL where expressible.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, toxic (0 or 1), for a subset of the documents
benchmark   item_id, text
pages       page_id, url, html
embeddings  vec_id, embedding, label
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    posexplode,
    try_add,
    try_multiply,
    zip_with,
)

from lumenfold.functions.sql import exprs
from lumenfold.llm import (
    bpe,
    chunk_dedup,
    decontamination,
    katz,
    secret_scan,
    toxicity,
    training_shards,
    url_filter,
    whitening,
)
from lumenfold.llm.embedding_join import embedding_join
from lumenfold.llm.hard_negatives import mine_hard_negatives
from lumenfold.llm.jaccard_join import jaccard_join
from lumenfold.llm.staging import ScratchSpace, stage
from lumenfold.llm.starter_findings import generate_synthetic_findings
from lumenfold.llm.token_counts import count_tokens
from lumenfold.llm.token_models import load_tokenizer
from lumenfold.llm.url_filter import UrlRule
from lumenfold.operators.distribution import repartition_if_small
from lumenfold.sources.storage import new_work_dir
from lumenfold.sources.tables import table_path

N_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
# Below this size, a table may have too few files to give every core an input split.
REPARTITION_BYTES_PER_CORE = 1 << 20
CONTEXT_TOKENS = 512
ROWS_PER_ANCHOR = 50
N_WHITENED_COMPONENTS = 32

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int) -> Column:
    """Return a predicate for membership in the given fold. A document with a null id belongs to no fold."""
    return expr(f"crc32(string(doc_id)) % {N_FOLDS} <=> {fold}")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
        REPARTITION_BYTES_PER_CORE,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even with its parts reordered, and locate the match."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text; return the token count and digests of the token ids and decoded bytes."""
    return bpe.encode(
        _read_documents(spark, data_dir), bpe.Tokenizer.from_file(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a Katz trigram model trained on four of the five folds, alongside a unigram baseline."""
    is_held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model, scores_df = katz.fit_and_score(
        _read_documents(spark, data_dir), ~is_held_out
    )
    scores_df = scores_df.withColumns(
        {"held_out": is_held_out, "train_tokens": lit(model.n_tokens).cast("long")}
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_by_order",
    ]
    return scores_df.selectExpr(
        "doc_id", "held_out", *metric_cols, "pow(10, -score / n_tokens) AS perplexity"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and digest of each detected credential, excluding candidates the forest model rejects."""
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    forest = secret_scan.fit_forest(generate_synthetic_findings(spark))
    findings_df = secret_scan.find_secrets(
        repartition_if_small(documents_df, "doc_id", 2 * REPARTITION_BYTES_PER_CORE),
        forest,
        "source",
    )
    return findings_df.filter("is_secret").selectExpr(
        "doc_id", "start", "length", "score", "sha2(value, 256) AS sha256"
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and report what was removed from each text."""
    deduplicated_df = chunk_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_removed_bytes > 0 AS has_repeats", "* EXCEPT (doc_id)"
    )


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards; return each slot's position, documents and stored token id hash."""
    output_dir = new_work_dir(spark, "token-shards")
    layout = training_shards.write_shards(
        read_table(spark, data_dir, "documents"), bpe.Tokenizer.from_file(), output_dir
    )
    agg_exprs = exprs(
        "sum(n_tokens) AS n_tokens",
        "sort_array(collect_list(struct(start, doc_id))).doc_id AS doc_ids",
    )
    slots_df = (
        training_shards.read_index(spark, output_dir)
        .groupBy("slot", "sequence", "shard")
        .agg(*agg_exprs)
    )
    hashes_df = training_shards.read_sequences(spark, output_dir).selectExpr(
        "slot", "xxhash64(token_ids) AS ids_hash"
    )
    joined_df = slots_df.join(hashes_df.hint("merge"), "slot")
    return joined_df.withColumn(
        "byte_offset", col("slot") % layout.shard_sequences * layout.stride
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity. The labels of one of the five folds are held out."""
    documents_df = _read_documents(spark, data_dir)
    scores_df = toxicity.score(
        documents_df, toxicity.fit(documents_df, read_training_labels(spark, data_dir))
    )
    return scores_df.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the level of abuse across its host's pages."""
    pages_df = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages_df, url_filter.label_abusive_pages(pages_df), URL_RULES
    )


URL_PARTS_AND_RULES_SQL = """
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS rule
FROM parts p
"""


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by a Jaccard similarity of at least 0.75 over five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir), count_links=False)


NEAR_COPY_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id != y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM common c JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * c.n >= 75 * (x.n + y.n - c.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, and keep the first of each cluster."""
    return embedding_join(read_table(spark, data_dir, "embeddings"))


def hard_negative_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine training triplets, using every fiftieth embedding as an anchor."""
    return mine_triplets(read_table(spark, data_dir, "embeddings"))


def mine_triplets(vectors_df: DataFrame) -> DataFrame:
    return mine_hard_negatives(vectors_df, col("vec_id") % ROWS_PER_ANCHOR == 0)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's byte and token counts, and whether it exceeds a 512-token context window."""
    counts_df = count_tokens(_read_documents(spark, data_dir), load_tokenizer())
    return counts_df.withColumn("over_limit", counts_df.n_tokens > CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the embeddings and return one row per vector and leading component."""
    return compute_whitened_components(read_table(spark, data_dir, "embeddings"))


def compute_whitened_components(vectors_df: DataFrame) -> DataFrame:
    """Return ``vec_id, component, n, deviation, whitened, explained, identity_error`` for the ``n`` fitted vectors.

    ``deviation`` is the squared distance from the mean, scaled by ``n`` squared. For integer vectors it is exact, or
    null on 64-bit overflow.
    """
    element_type = "long" if whitening.has_integral_embeddings(vectors_df) else "double"
    with ScratchSpace(vectors_df.sparkSession, "vectors") as scratch:
        vectors_df = scratch.stage(
            vectors_df.select("vec_id", col("embedding").cast(f"array<{element_type}>"))
        )
        moments = whitening.compute_moments(vectors_df)
        model = whitening.Whitening.from_moments(moments, N_WHITENED_COMPONENTS)
        sums = lit(moments.sums).cast(f"array<{element_type}>")
        scaled_diffs = zip_with(
            "embedding", sums, lambda value, total: moments.n * value - total
        )
        sum_of_squares = aggregate(
            scaled_diffs,
            lit(0).cast(element_type),
            lambda acc, x: try_add(acc, try_multiply(x, x)),
        )
        whitened_df = whitening.whiten(vectors_df, model).select(
            "vec_id", sum_of_squares.alias("deviation"), "whitened"
        )
        whitened_df = stage(whitened_df, "whitened")
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(moments.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )
