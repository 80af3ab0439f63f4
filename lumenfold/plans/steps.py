"""Individual steps of the larger jobs, each returning its input alongside its output to debug unexpected results."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.functions import labels, paths, positions, sizes
from lumenfold.operators import dataset, evaluation, extraction, geo, timeline
from lumenfold.operators.sizes import filter_dimensions as sized_photos
from lumenfold.plans.evaluation import EPOCH_METRICS_SQL
from lumenfold.plans.shared_sql import (
    CLASSES_SQL,
    IS_IMAGE_SQL,
    LABELLED_SQL,
    PHOTOS_SQL,
)
from lumenfold.sources.tables import read_table


def filter_extensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the files with an image extension, without reading their content."""
    return extraction.filter_extensions(read_table(spark, sf_dir, "photo_files")).drop(
        "content"
    )


IMAGE_FILES_SQL = f"SELECT path, modified_at FROM photo_files WHERE {IS_IMAGE_SQL}"


def file_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the basename of each file path."""
    return read_table(spark, sf_dir, "photo_files").select(
        "path", paths.file_name().alias("file_name")
    )


FILE_NAME_SQL = "SELECT path, split_part(path, '/', -1) AS file_name FROM photo_files"


def extract_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each image's format and dimensions, or the error if its header cannot be read."""
    return _load_headers(spark, sf_dir).select(
        "path", "format", "width", "height", "error"
    )


def extract_exif(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each image's raw EXIF modification time and camera model."""
    return _load_headers(spark, sf_dir).select("path", "datetime", "camera_model")


def extract_camera(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each image's camera make, ISO, focal length and raw original capture time."""
    return _load_headers(spark, sf_dir).select(
        "path", "camera_make", "iso", "focal_length", "datetime_original"
    )


def extract_gps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each image's dimensions and signed GPS coordinates."""
    catalog = extraction.extract_metadata(read_table(spark, sf_dir, "photo_files"))
    return catalog.select(
        "path", "file_name", "width", "height", "latitude", "longitude"
    )


def dms_to_decimal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each image's raw GPS tags alongside their values in decimal degrees."""
    columns = ["path"]
    for axis in ("latitude", "longitude"):
        tag_columns = (f"{axis}_dms", f"{axis}_hemisphere")
        columns += [*tag_columns, positions.dms_to_decimal(*tag_columns).alias(axis)]
    return _load_headers(spark, sf_dir).select(*columns)


def filter_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog rows used in the size profiles: those with non-null width and height."""
    return sized_photos(read_table(spark, sf_dir, "photo_catalog"))


SIZED_PHOTOS_SQL = (
    "SELECT * FROM photo_catalog WHERE width IS NOT NULL AND height IS NOT NULL"
)


def resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each catalog row's pixel count, or null if a dimension is missing."""
    return _load_dimensions(spark, sf_dir).withColumn("resolution", sizes.resolution())


RESOLUTION_SQL = f"SELECT path, width, height, resolution FROM {PHOTOS_SQL}"


def aspect_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each catalog row's width-to-height ratio, or null if a dimension is missing or the height is zero."""
    return _load_dimensions(spark, sf_dir).withColumn(
        "aspect_ratio", sizes.aspect_ratio()
    )


ASPECT_RATIO_SQL = f"SELECT path, width, height, aspect_ratio FROM {PHOTOS_SQL}"


def size_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each catalog row's size category, or null if a dimension is missing."""
    return _load_dimensions(spark, sf_dir).withColumn(
        "size_category", sizes.size_category()
    )


SIZE_CATEGORY_SQL = f"SELECT path, width, height, size_category FROM {PHOTOS_SQL}"


def date_token(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the eight-digit candidate date token from each file name."""
    return _load_name_dates(spark, sf_dir).select("path", "file_name", "date_token")


DATE_TOKEN_SQL = f"SELECT path, file_name, date_token FROM {PHOTOS_SQL}"


def parse_name_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each file name's date token into a date, or null if it is invalid or out of range."""
    return _load_name_dates(spark, sf_dir).select(
        "path", "date_token", "date_from_name"
    )


NAME_DATE_SQL = f"SELECT path, date_token, date_from_name FROM {PHOTOS_SQL}"


def photo_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the year of each catalog row's file-name date, the grouping key for the yearly counts."""
    return _load_name_dates(spark, sf_dir).select(
        "path", "date_from_name", "photo_year"
    )


PHOTO_YEAR_SQL = (
    f"SELECT path, date_from_name, year(date_from_name) AS photo_year FROM {PHOTOS_SQL}"
)


def filter_dated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the photos included in the yearly counts: those with known dimensions and a file-name date."""
    return timeline.filter_dated(filter_dimensions(spark, sf_dir)).select(
        "path", "width", "height", "date_from_name"
    )


DATED_PHOTOS_SQL = f"""
SELECT path, width, height, date_from_name FROM {PHOTOS_SQL} WHERE resolution IS NOT NULL AND date_from_name IS NOT NULL
"""


def filter_geotagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog rows that have GPS coordinates, with all columns."""
    return geo.filter_geotagged(read_table(spark, sf_dir, "photo_catalog"))


GEOTAGGED_PHOTOS_SQL = (
    "SELECT * FROM photo_catalog WHERE isfinite(latitude) AND isfinite(longitude)"
)


def geo_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean coordinates of all geotagged photos, used as the map center."""
    return geo.geo_center(read_table(spark, sf_dir, "photo_catalog"))


GEO_CENTER_SQL = f"""
SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude FROM ({GEOTAGGED_PHOTOS_SQL})
"""


def filter_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the label rows that belong to a target class, with the encoded label."""
    return dataset.filter_classes(read_table(spark, sf_dir, "photo_labels"))


CLASS_ROWS_SQL = (
    f"SELECT label_id, photo_id, semantic_bucket, tags, label FROM {LABELLED_SQL}"
)


def encode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each row's class as a label and decode it back to a class name; both are null for non-target classes."""
    return read_table(spark, sf_dir, "photo_labels").select(
        "label_id",
        "semantic_bucket",
        labels.encode_label().alias("label"),
        labels.decode_label().alias("class_name"),
    )


ENCODED_LABELS_SQL = f"""
SELECT label_id, semantic_bucket, label, class_name
FROM photo_labels LEFT JOIN {CLASSES_SQL} ON class_name = semantic_bucket
"""


def image_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the expected image file name for each label row."""
    labels_df = read_table(spark, sf_dir, "photo_labels")
    return labels_df.select(
        "label_id", "photo_id", labels.image_path().alias("image_file")
    )


IMAGE_PATH_SQL = "SELECT label_id, photo_id, 'im' || photo_id || '.jpg' AS image_file FROM photo_labels"


def accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the accuracy of each evaluation pass."""
    return _load_epoch_metrics(spark, sf_dir).select(
        *evaluation.EVALUATION_KEYS, "accuracy"
    )


ACCURACY_SQL = f"SELECT run_id, split, epoch, accuracy FROM {EPOCH_METRICS_SQL}"


def weighted_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the support-weighted F1 of each evaluation pass."""
    return _load_epoch_metrics(spark, sf_dir).select(
        *evaluation.EVALUATION_KEYS, "weighted_f1"
    )


WEIGHTED_F1_SQL = f"SELECT run_id, split, epoch, weighted_f1 FROM {EPOCH_METRICS_SQL}"


def _load_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extraction.read_headers(
        extraction.filter_extensions(read_table(spark, sf_dir, "photo_files"))
    )


def _load_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "photo_catalog").select("path", "width", "height")


def _load_name_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timeline.with_name_date(read_table(spark, sf_dir, "photo_catalog"))


def _load_epoch_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.accuracy_and_f1(
        evaluation.filter_valid_scores(read_table(spark, sf_dir, "eval_scores"))
    )
