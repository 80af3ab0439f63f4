"""Validation of stored model checkpoints against the current labels."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lumenfold.functions.sql import exprs
from lumenfold.kernels.network import BACKBONE_TENSORS
from lumenfold.operators.batching import with_ordered_batches
from lumenfold.operators.dataset import filter_classes
from lumenfold.operators.evaluation import LABELS, evaluate
from lumenfold.operators.inference import attach_features, predict_classes
from lumenfold.sources.checkpoints import model_from_arrow
from lumenfold.sources.storage import checkpoint

HEADS_PER_JOB = 16


def validate_checkpoints(
    labels: DataFrame, features: DataFrame, models: DataFrame, batch_size: int = 32
) -> DataFrame:
    """Return ``model_id, epoch, n, n_batches, val_loss, val_acc, val_f1, is_best`` for each model.

    Each classifier head scores all labelled rows with valid cached features, in batches ordered by ``label_id``. The
    loss uses inverse-frequency class weights and averages the batch means, weighted by batch size. With no rows, all
    three metrics are null. The best model has the highest F1 above 0, with ties broken by lowest epoch, then lowest ID.

    Heads are collected to the driver ``HEADS_PER_JOB`` at a time; backbone weights are never collected.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    feature_dims = dict(
        models.selectExpr(
            "model_id", "size(hidden_weight) div size(hidden_bias)"
        ).collect()
    )
    if not feature_dims:
        raise ValueError("no checkpoint exists: the table of models is empty")
    if len(set(feature_dims.values())) > 1:
        raise ValueError(
            "the checkpoints take features of different lengths, so one table cannot serve them all"
        )
    labelled = filter_classes(labels).select("label_id", "photo_id", "label")
    samples = checkpoint(
        attach_features(labelled, features, max(feature_dims.values()))
    )
    class_counts = samples.selectExpr(
        *(f"count_if(label = {label})" for label in LABELS)
    ).first()
    batched = checkpoint(
        with_ordered_batches(samples, batch_size).select(
            "label", "batch_no", "features"
        )
    )

    model_ids = sorted(feature_dims)
    offsets = range(0, len(feature_dims), HEADS_PER_JOB)
    model_chunks = (
        models.filter(col("model_id").isin(model_ids[offset : offset + HEADS_PER_JOB]))
        for offset in offsets
    )
    metrics = functools.reduce(
        DataFrame.union,
        (
            checkpoint(_compute_validation_metrics(batched, chunk, class_counts))
            for chunk in model_chunks
        ),
    )
    model_metrics = models.select("model_id", "epoch").join(metrics, "model_id", "left")
    return model_metrics.selectExpr(
        "model_id",
        "epoch",
        f"{sum(class_counts)}L AS n",
        f"{-(-sum(class_counts) // batch_size)}L AS n_batches",
        "* EXCEPT (model_id, epoch)",
        "coalesce(val_f1 > 0, false) AND row_number() OVER (ORDER BY val_f1 DESC, epoch, model_id) = 1 AS is_best",
    )


def _compute_validation_metrics(
    batched: DataFrame, models: DataFrame, counts: tuple[int, ...]
) -> DataFrame:
    heads = models.withColumns(
        {name: lit(None).cast("array<float>") for name in BACKBONE_TENSORS}
    ).toArrow()
    predictions = (
        predict_classes(batched, model_from_arrow(heads.slice(index, 1)))
        for index in range(len(heads))
    )
    scores = functools.reduce(DataFrame.union, predictions).selectExpr(
        "*", "model_id AS run_id", "0 AS epoch"
    )
    run_class_counts = models.select(
        col("model_id").alias("run_id"), lit(list(counts)).alias("train_counts")
    )
    output_cols = exprs(
        "run_id AS model_id",
        "batch_loss AS val_loss",
        "accuracy AS val_acc",
        "weighted_f1 AS val_f1",
    )
    return evaluate(scores, run_class_counts, ["run_id"]).select(*output_cols)
