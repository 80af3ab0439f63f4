"""Queries that apply each preprocessing step to all images and return summary statistics per image.

The steps produce full images and tensors; call the operators with their default output to get those instead.
"""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import decoding, images, inference
from lumenfold.operators.dataset import filter_classes
from lumenfold.operators.distribution import repartition_if_small
from lumenfold.operators.picture_summaries import (
    DIAGONAL_OUTPUT,
    FILLED_PIXELS_OUTPUT,
    MD5_OUTPUT,
    MEAN_VALUE_OUTPUT,
    TENSOR_PROFILE_OUTPUT,
    make_channel_means_output,
    combine_outputs,
)
from lumenfold.sources.tables import read_table

MEAN_COLUMNS = ("mean_r", "mean_g", "mean_b", "corner_mean")
CROP_OFFSETS = {"center_left": "crop_left", "center_top": "crop_top"}

# Raw pixel data is many times larger than the encoded files, so only very small tables are worth shuffling.
PIXEL_BYTES_PER_CORE = 2 << 20


def decode_rgb(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each image file and return its dimensions and channel means, which are null if decoding fails."""
    stats_df = images.map_images(
        _load_decoded_images(spark, sf_dir), make_channel_means_output(corner_divisor=2)
    )
    stat_exprs = (
        f"if(is_fallback, NULL, {name}) AS {name}"
        for name in ("width", "height", *MEAN_COLUMNS)
    )
    return stats_df.selectExpr("file_name", "NOT is_fallback AS decoded", *stat_exprs)


def attach_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each verified label row to its image, falling back to a black image if the file cannot be decoded."""
    labelled_df = filter_classes(read_table(spark, sf_dir, "photo_labels")).select(
        "label_id", "photo_id", "label"
    )
    joined_df = inference.attach_images(
        labelled_df, read_table(spark, sf_dir, "class_images")
    )
    return images.map_images(joined_df.drop("file_name"), MEAN_VALUE_OUTPUT)


def resize_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resize each image so that its shorter side is 256 pixels."""
    return images.resize_images(
        _load_images(spark, sf_dir),
        output=combine_outputs(MEAN_VALUE_OUTPUT, DIAGONAL_OUTPUT),
    )


def center_crop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Center-crop each image to 224x224 pixels."""
    cropped_df = images.center_crop(
        _load_images(spark, sf_dir),
        output=combine_outputs(MEAN_VALUE_OUTPUT, MD5_OUTPUT),
    )
    return cropped_df.withColumnsRenamed(CROP_OFFSETS).drop("width", "height")


def normalize_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each image to a channel-first tensor with the standard per-channel normalisation."""
    return images.normalize_images(
        _load_images(spark, sf_dir), TENSOR_PROFILE_OUTPUT
    ).drop("width", "height")


def random_crop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crop a random region covering 75 to 100 percent of each image and resize it to 224x224 pixels."""
    cropped_df = images.random_crop(
        _load_images(spark, sf_dir),
        output=combine_outputs(MEAN_VALUE_OUTPUT, DIAGONAL_OUTPUT),
    )
    return cropped_df.select(
        "photo_id", "is_central", *images.BOX_COLUMNS, "mean_value", "diagonal"
    )


def random_flip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly flip about half of the images horizontally."""
    flipped_df = images.random_flip(
        _load_images(spark, sf_dir),
        output=combine_outputs(MEAN_VALUE_OUTPUT, MD5_OUTPUT),
    )
    return flipped_df.select(
        "photo_id", "width", "height", "flipped", "mean_value", "pixels_md5"
    )


def random_rotation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rotate each image by a random angle of up to 15 degrees."""
    rotated_df = images.random_rotation(
        _load_images(spark, sf_dir),
        output=combine_outputs(
            FILLED_PIXELS_OUTPUT, MEAN_VALUE_OUTPUT, DIAGONAL_OUTPUT
        ),
    )
    return rotated_df.select(
        "photo_id", "width", "height", "angle", "n_filled", "mean_value", "diagonal"
    )


def color_jitter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adjust each image's brightness, contrast and saturation by random factors, in random order."""
    return images.color_jitter(
        _load_images(spark, sf_dir),
        output=combine_outputs(MEAN_VALUE_OUTPUT, DIAGONAL_OUTPUT),
    ).drop("width", "height")


def eval_tensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess each image file for scoring: decode, resize, center-crop and normalise."""
    preprocessed_df = images.eval_tensors(
        _load_decoded_images(spark, sf_dir), make_channel_means_output(corner_divisor=4)
    )
    return preprocessed_df.withColumnsRenamed(CROP_OFFSETS).drop("width", "height")


def augmented_tensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess each image file for the first training epoch: decode, crop, flip, rotate, jitter and normalise."""
    sampler = images.Draws(key="file_name")
    augmented_df = images.augmented_tensors(
        _load_decoded_images(spark, sf_dir),
        sampler,
        make_channel_means_output(corner_divisor=4),
    )
    return augmented_df.selectExpr(
        "file_name", "is_fallback", *images.AUGMENT_COLUMNS, *MEAN_COLUMNS
    )


def _load_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(
        images.filter_valid_images(read_table(spark, sf_dir, "rgb_images")),
        "photo_id",
        PIXEL_BYTES_PER_CORE,
    )


def _load_decoded_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decoding.decode_or_black(
        repartition_if_small(read_table(spark, sf_dir, "class_images"), "file_name")
    )
