"""Jobs that apply saved models to image files and cached features."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.functions.labels import encode_label, parse_photo_id
from lumenfold.models import Backbone
from lumenfold.operators import evaluation, inference, validation
from lumenfold.operators.dataset import aggregate_label_counts
from lumenfold.operators.distribution import prefilter_files
from lumenfold.sources.checkpoints import ModelSource, best_model, read_models
from lumenfold.sources.folders import FileSource, load_image_table
from lumenfold.sources.storage import checkpoint
from lumenfold.sources.versions import publish_and_reload, publish_json


def embed_images(
    spark: SparkSession, images: FileSource, backbone: Backbone, output: str
) -> DataFrame:
    """Write and return one feature vector per file, with ``photo_id`` as the join key for head training."""
    embeddings = inference.embed_images(load_image_table(spark, images), backbone)
    return publish_and_reload(
        embeddings.withColumn("photo_id", parse_photo_id()), output
    )


def classify_folder(
    spark: SparkSession,
    images: FileSource,
    models: ModelSource,
    output: str,
    backbone: Backbone | None = None,
) -> DataFrame:
    """Write and return the best model's prediction for each file. Undecodable files are scored as black images."""
    predictions = inference.classify_images(
        load_image_table(spark, images), best_model(spark, models), backbone
    )
    return publish_and_reload(predictions, output)


def evaluate_saved_model(
    spark: SparkSession,
    labels: DataFrame,
    images: FileSource,
    models: ModelSource,
    output: str,
    backbone: Backbone | None = None,
) -> DataFrame:
    """Score all labelled images with the best model and return per-class precision, recall and F1.

    Each file is scored once and weighted by its number of label rows. Predictions are matched to labels using
    the model's own class mapping. The ``confusion_matrix`` and ``metrics`` (accuracy, weighted F1) are written as JSON.
    """
    files = load_image_table(spark, images)
    model = best_model(spark, models)
    label_counts = aggregate_label_counts(labels, files).filter("verified")
    label_counts = checkpoint(label_counts.withColumnRenamed("image_file", "file_name"))
    scored_files = inference.classify_images(
        prefilter_files(files, label_counts, "file_name"), model, backbone
    )
    predictions = label_counts.join(scored_files, "file_name").withColumn(
        "prediction", encode_label("class_name")
    )
    matrix = publish_json(
        evaluation.confusion_matrix(predictions, weight="copies"),
        f"{output}/confusion_matrix",
    )
    metrics = evaluation.accuracy_and_f1(matrix, keys=[], weight="n")
    publish_json(
        metrics.selectExpr(f"{model.model_id}L AS model_id", "*"), f"{output}/metrics"
    )
    return evaluation.class_scores(matrix, weight="n")


def validate_checkpoints(
    spark: SparkSession,
    labels: DataFrame,
    features: DataFrame,
    models: ModelSource,
    batch_size: int = 32,
) -> DataFrame:
    """Validate every saved checkpoint on the labels and their cached features, and flag the best.

    The metrics saved with a checkpoint reflect the labels at training time, so they are not comparable across runs.
    """
    return validation.validate_checkpoints(
        labels, features, read_models(spark, models), batch_size
    )
