"""Queries for model checkpointing and batch inference."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.jobs import scoring as jobs
from lumenfold.operators import inference
from lumenfold.sources.checkpoints import (
    best_model,
    describe_models,
    read_models,
    write_models,
)
from lumenfold.sources.storage import new_work_dir
from lumenfold.sources.tables import read_table, read_tables


def embed_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute and write one feature vector per image file, using the best saved model's backbone."""
    backbone = best_model(spark, read_table(spark, sf_dir, "saved_models")).backbone()
    images = read_table(spark, sf_dir, "class_images")
    return jobs.embed_images(
        spark, images, backbone, new_work_dir(spark, "features")
    ).drop("photo_id")


def classify_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every image in the folder with the best saved model and write the predictions."""
    images, models = read_tables(spark, sf_dir, "class_images", "saved_models")
    return jobs.classify_folder(
        spark, images, models, new_work_dir(spark, "predictions")
    )


def evaluate_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all labelled images with the best saved model and report per-class metrics."""
    labels, images, models = read_tables(
        spark, sf_dir, "photo_labels", "class_images", "saved_models"
    )
    return jobs.evaluate_saved_model(
        spark, labels, images, models, new_work_dir(spark, "evaluation")
    )


def predict_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the cached feature vectors with the best saved model's classification head."""
    model = best_model(spark, read_table(spark, sf_dir, "saved_models"))
    features = inference.filter_valid_features(
        read_table(spark, sf_dir, "photo_features"), model.n_features
    )
    return inference.predict_classes(features, model)


PREDICT_CLASSES_SQL = """
WITH best AS (SELECT * FROM saved_models ORDER BY val_f1 DESC, model_id LIMIT 1),
units AS (
    SELECT unit, hidden_weight[64 * unit + 1 : 64 * unit + 64]::DOUBLE[] AS weights, hidden_bias[unit + 1] AS bias
    FROM (SELECT *, unnest(range(512)) AS unit FROM best)),
outputs AS (
    SELECT label, out_weight[512 * label + 1 : 512 * label + 512]::DOUBLE[] AS weights, out_bias[label + 1] AS bias
    FROM (SELECT *, unnest(range(6)) AS label FROM best)),
vectors AS (
    SELECT DISTINCT photo_id, features::DOUBLE[] AS features FROM photo_features
    WHERE len(features) = 64 AND len([value FOR value IN features IF isfinite(value)]) = 64),
activated AS (
    SELECT photo_id,
           (SELECT list(greatest(0, list_dot_product(weights, features) + bias) ORDER BY unit) FROM units) AS hidden
    FROM vectors),
scored AS (
    SELECT photo_id, (SELECT list(list_dot_product(weights, hidden) + bias ORDER BY label) FROM outputs) AS logits
    FROM activated)
SELECT photo_id, (SELECT model_id FROM best) AS model_id, logits,
       (list_position(logits, list_max(logits)) - 1)::BIGINT AS prediction,
       (SELECT classes FROM best)[prediction + 1] AS class_name
FROM scored
"""


def validate_checkpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each saved model against the current labels, in batches over the full dataset, and reselect the best."""
    labels, features, models = read_tables(
        spark, sf_dir, "photo_labels", "photo_features", "saved_models"
    )
    return jobs.validate_checkpoints(spark, labels, features, models)


def checkpoint_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the saved models as checkpoints, read them back, and summarise each loaded tensor."""
    checkpoint_dir = new_work_dir(spark, "checkpoints")
    write_models(read_table(spark, sf_dir, "saved_models"), checkpoint_dir)
    return describe_models(read_models(spark, checkpoint_dir))


MODEL_TENSORS_SQL = """
SELECT model_id, tensor_name, epoch, val_f1, val_acc, classes,
       model_id = (SELECT model_id FROM saved_models ORDER BY val_f1 DESC, model_id LIMIT 1) AS is_best,
       len(tensor) AS n_values, list_sum([abs(value::DOUBLE) * place FOR value, place IN tensor]) AS checksum
FROM saved_models
UNPIVOT (tensor FOR tensor_name IN (patch_weight, patch_bias, hidden_weight, hidden_bias, out_weight, out_bias))
"""
