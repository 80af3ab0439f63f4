"""Queries that build datasets from photo labels."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.jobs import dataset as jobs
from lumenfold.operators import batching, dataset, labelling
from lumenfold.plans.shared_sql import CLASSES_SQL, LABELLED_SQL
from lumenfold.sources import label_csv
from lumenfold.sources.storage import new_work_dir
from lumenfold.sources.tables import read_table, read_tables

TAG_TABLES = ("photo_tags", "class_keywords")


def derive_semantic_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each photo a class by tag voting, falling back to ``other`` or ``unknown``, and write the label CSV."""
    files, class_images, tags, keywords = read_tables(
        spark, sf_dir, "photo_files", "class_images", *TAG_TABLES
    )
    return jobs.derive_semantic_buckets(
        spark, files, tags, keywords, new_work_dir(spark, "labels"), class_images
    )


def top_tags_per_bucket(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each class's top 20 tags and how representative they are, to explain labels and find new keywords."""
    files, class_images, tags, keywords = read_tables(
        spark, sf_dir, "photo_files", "class_images", *TAG_TABLES
    )
    labels = labelling.derive_semantic_buckets(
        labelling.list_photos(files, class_images), tags, keywords
    )
    return labelling.top_tags_per_bucket(labels, keywords)


def profile_subjects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each photo's metadata with its class, and summarise where, when and how each subject is photographed."""
    tables = read_tables(spark, sf_dir, "photo_files", *TAG_TABLES)
    return jobs.profile_subjects(spark, *tables, new_work_dir(spark, "subjects"))


def read_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the label CSV export into a typed DataFrame."""
    return label_csv.read_features(spark, read_table(spark, sf_dir, "label_files"))


def prepare_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build verified, stratified splits with class weights from the label CSV and the image folder."""
    labels, images = read_tables(spark, sf_dir, "label_files", "class_images")
    return jobs.prepare_dataset(
        spark, labels, images, new_work_dir(spark, "dataset")
    ).drop("place")


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the label rows per target class, before file verification."""
    return dataset.class_distribution(_load_labelled_rows(spark, sf_dir))


CLASS_DISTRIBUTION_SQL = f"""
SELECT label, semantic_bucket, count(*) AS n, n / sum(n) OVER () AS class_share,
       row_number() OVER (ORDER BY n DESC, label) AS ranking
FROM {LABELLED_SQL} GROUP BY label, semantic_bucket
"""


def verify_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether the expected image file exists for each labelled row."""
    checked_df = dataset.verify_files(
        _load_labelled_rows(spark, sf_dir), read_table(spark, sf_dir, "class_images")
    )
    return checked_df.select("label_id", "photo_id", "label", "image_file", "verified")


VERIFY_FILES_SQL = (
    f"SELECT label_id, photo_id, label, image_file, verified FROM {LABELLED_SQL}"
)


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label row count after each preparation step, and the train, validation and test split sizes."""
    return dataset.row_counts(_load_label_counts(spark, sf_dir))


ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM photo_labels) AS n_loaded, count(*) AS n_labelled,
       count(*) FILTER (verified) AS n_verified,
       4 * n_verified // 5 AS n_train, (n_verified - n_train) // 2 AS n_val, n_verified - n_train - n_val AS n_test
FROM {LABELLED_SQL}
"""


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute inverse-frequency loss weights from the training split."""
    return dataset.class_weights(_load_label_counts(spark, sf_dir))


CLASS_WEIGHTS_SQL = f"""
WITH counts AS (
    SELECT label, class_name, count(*) FILTER (verified) AS n
    FROM {CLASSES_SQL} LEFT JOIN {LABELLED_SQL} USING (label) GROUP BY ALL),
quotas AS (SELECT *, greatest(sum(n) OVER (), 1) AS total, 4 * sum(n) OVER () // 5 AS places FROM counts),
shares AS (
    SELECT *, n * places // total AS whole, row_number() OVER (ORDER BY n * places % total DESC, label) AS turn
    FROM quotas)
SELECT label, class_name, (whole + (turn <= places - sum(whole) OVER ())::INT)::BIGINT AS n_train,
       places / (6 * greatest(n_train, 1)) AS class_weight
FROM shares
"""


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the labelled rows 80/10/10 with exact split sizes, stratified by class."""
    return dataset.stratified_split(_load_labelled_rows(spark, sf_dir)).select(
        "label_id", "photo_id", "label", "split"
    )


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign rows to batches of 32: in stored order for evaluation, reshuffled for each of 25 training epochs."""
    return batching.assign_batches(_load_labelled_rows(spark, sf_dir))


def _load_labelled_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dataset.filter_classes(read_table(spark, sf_dir, "photo_labels"))


def _load_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dataset.aggregate_label_counts(
        *read_tables(spark, sf_dir, "photo_labels", "class_images")
    )
