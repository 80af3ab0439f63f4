"""Build verified, stratified training, validation and test sets from label rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from lumenfold.functions.draws import seeded_hash
from lumenfold.functions.labels import (
    decode_label,
    encode_label,
    image_path,
    is_known_class,
)
from lumenfold.functions.sql import exprs
from lumenfold.operators.distribution import lookup_join
from lumenfold.operators.ranking import hash_block_sql
from lumenfold.schemas import CLASSES

LABEL_KEY = ("label_id",)
COPIES_PER_CHUNK = 10_000

# Training fraction of all rows, and validation fraction of the remaining rows. Both row counts are rounded down.
TRAIN_SHARE = Fraction(4, 5)
VAL_SHARE = Fraction(1, 2)


def filter_classes(labels: DataFrame) -> DataFrame:
    """Keep rows whose ``semantic_bucket`` exactly matches a target class, and add the encoded ``label``."""
    return labels.filter(is_known_class()).withColumn("label", encode_label())


def class_distribution(labeled_df: DataFrame, weight: str = "1") -> DataFrame:
    """Return the row count, share and rank of each class. Each row counts ``weight`` times."""
    counts = (
        labeled_df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(expr(f"sum({weight}) AS n"))
    )
    return counts.withColumn("semantic_bucket", decode_label()).selectExpr(
        "label",
        "semantic_bucket",
        "n",
        "n / sum(n) OVER () AS class_share",
        "bigint(row_number() OVER (ORDER BY n DESC, label)) AS ranking",
    )


def verify_files(
    labeled_df: DataFrame, images: DataFrame, row_key: Sequence[str] = LABEL_KEY
) -> DataFrame:
    """Add each row's expected ``image_file`` and a ``verified`` flag for whether it exists. No file content is read."""
    listing = images.selectExpr("file_name AS image_file", "true AS verified")
    joined = lookup_join(
        labeled_df.withColumn("image_file", image_path()),
        listing,
        "image_file",
        row_key,
        "left",
    )
    return joined.withColumn("verified", expr("verified IS NOT NULL"))


def aggregate_label_counts(
    labels: DataFrame, images: DataFrame, by_path: bool = False
) -> DataFrame:
    """Count the ``copies`` per photo and ``label`` (null for unknown classes), and add the ``verified`` flag.

    Pre-aggregating leaves at most seven rows per photo, which prevents skew in the join with the file listing.
    With ``by_path``, ``image_file`` is taken from the label's ``path`` instead of being derived from the photo id.
    """
    labeled_df = labels.withColumns(
        {
            "image_file": col("path") if by_path else image_path(),
            "label": encode_label(),
        }
    )
    label_counts = labeled_df.groupBy("image_file", "label").agg(
        *exprs("min(photo_id) AS photo_id", "count(*) AS copies")
    )
    listing = images.selectExpr("file_name AS image_file", "true AS verified")
    joined = label_counts.join(listing, "image_file", "left")
    return joined.withColumn(
        "verified", expr("verified IS NOT NULL AND label IS NOT NULL")
    )


def explode_copies(label_counts: DataFrame) -> DataFrame:
    """Explode counts into one row per copy. ``copy_no`` gives duplicate records a key independent of row order."""
    chunks = label_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK})) AS first_copy"
    )
    last_copy = f"least(first_copy + {COPIES_PER_CHUNK}, copies) - 1"
    return chunks.repartition("image_file", "first_copy").selectExpr(
        "* EXCEPT (copies, first_copy)",
        f"explode(sequence(first_copy, {last_copy})) AS copy_no",
    )


def row_counts(label_counts: DataFrame) -> DataFrame:
    """Return one row with the loaded, labeled and verified row counts and the sizes of the three splits."""
    return label_counts.selectExpr(
        "coalesce(sum(copies), 0) AS n_loaded",
        "coalesce(sum(copies) FILTER (WHERE label IS NOT NULL), 0) AS n_labelled",
        "coalesce(sum(copies) FILTER (WHERE verified), 0) AS n_verified",
    ).selectExpr(
        "*",
        f"{_floor_fraction_sql('n_verified', TRAIN_SHARE)} AS n_train",
        f"{_floor_fraction_sql('n_verified - n_train', VAL_SHARE)} AS n_val",
        "n_verified - n_train - n_val AS n_test",
    )


def split_sizes(labeled_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute ``n_train``, ``n_val`` and ``class_weight`` for an 80/10/10 split of every class, including empty ones.

    The class weight is inversely proportional to the class's training frequency; an empty class counts as one row.
    """
    all_classes = labeled_df.sparkSession.sql(
        f"SELECT explode(sequence(0L, {len(CLASSES) - 1})), 0"
    )
    weighted_df = labeled_df.selectExpr("label", f"{weight} AS n").union(all_classes)
    return _with_split_sizes(
        weighted_df.groupBy("label").agg(expr("sum(n) AS n"))
    ).drop("n")


def _with_split_sizes(class_counts: DataFrame) -> DataFrame:
    sizes = _allocate_by_largest_remainder(
        _allocate_by_largest_remainder(class_counts, "n", TRAIN_SHARE, "n_train"),
        "n - n_train",
        VAL_SHARE,
        "n_val",
    )
    return sizes.selectExpr(
        "*",
        f"sum(n_train) OVER () / ({len(CLASSES)} * greatest(n_train, 1)) AS class_weight",
    )


def _floor_fraction_sql(count_sql: str, fraction: Fraction) -> str:
    return f"({count_sql}) * {fraction.numerator} div {fraction.denominator}"


def _allocate_by_largest_remainder(
    class_counts: DataFrame, available_sql: str, fraction: Fraction, output_col: str
) -> DataFrame:
    """Allocate a fraction of the available rows across classes by largest remainder. Ties go to the lower label."""
    with_total = class_counts.selectExpr(
        "*", f"greatest(sum({available_sql}) OVER (), 1) AS pool"
    )
    quotas = with_total.selectExpr(
        "*",
        f"{_floor_fraction_sql('pool', fraction)} AS places",
        f"cast({available_sql} AS DECIMAL(18, 0)) * places AS claim",
    )
    remainder_rank = "row_number() OVER (ORDER BY claim % pool DESC, label)"
    n_unallocated = "places - sum(claim div pool) OVER ()"
    return quotas.selectExpr(
        "* EXCEPT (pool, places, claim)",
        f"claim div pool + int({remainder_rank} <= {n_unallocated}) AS {output_col}",
    )


def stratified_split(
    labeled_df: DataFrame, seed: int = 42, row_key: Sequence[str] = LABEL_KEY
) -> DataFrame:
    """Add ``split`` (``train``, ``val`` or ``test``) with the exact sizes from ``split_sizes``, and ``class_weight``.

    Each class is ordered by a hash of the seed and ``row_key``, which must be unique within the class, so the result
    does not depend on partitioning or input order. ``place`` is the row's zero-based position in that ordering.

    The input is scanned twice. One pass counts rows by class and hash block, producing a small table with both the
    class quotas and each block's start offset. The other pass ranks the rows within their blocks.
    """
    sort_hash = seeded_hash(seed, "split", "label", *row_key)
    blocked_df = labeled_df.withColumn("_block", expr(hash_block_sql(sort_hash)))
    block_counts = blocked_df.groupBy("label", "_block").count()
    class_counts = block_counts.groupBy("label").agg(
        *exprs("sum(count) AS n", "collect_list(struct(_block, count)) AS blocks")
    )
    block_start = (
        "sum(count) OVER (PARTITION BY label ORDER BY _block) - count AS _start"
    )
    block_offsets = (
        _with_split_sizes(class_counts)
        .selectExpr("*", "inline(blocks)")
        .selectExpr("* EXCEPT (n, blocks, count)", block_start)
    )
    index_in_block = f"row_number() OVER (PARTITION BY label, _block ORDER BY {', '.join([sort_hash, *row_key])}) - 1 AS _inside"
    ranked = blocked_df.selectExpr("*", index_in_block).join(
        broadcast(block_offsets), ["label", "_block"]
    )
    return ranked.selectExpr(
        "* EXCEPT (_block, _start, _inside, n_train, n_val)",
        "_start + _inside AS place",
        "CASE WHEN place < n_train THEN 'train' WHEN place < n_train + n_val THEN 'val' ELSE 'test' END AS split",
    )


def class_weights(label_counts: DataFrame) -> DataFrame:
    """Compute each class's loss weight from the training split of the verified rows."""
    sizes = split_sizes(label_counts.filter("verified"), "copies").withColumn(
        "class_name", decode_label()
    )
    return sizes.select("label", "class_name", "n_train", "class_weight")
