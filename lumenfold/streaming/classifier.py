"""Streaming jobs for classifier inference and training monitoring."""

from pyspark.sql import DataFrame

from lumenfold.models import Backbone
from lumenfold.operators import inference, runs
from lumenfold.sources.checkpoints import (
    ModelSource,
    best_model,
    read_models,
    write_models,
)
from lumenfold.sources.versions import has_version
from lumenfold.streaming.sinks import StreamJob, build_append_job, build_upsert_job


def classify_images(
    images: DataFrame,
    models: ModelSource,
    output: str,
    backbone: Backbone | None = None,
) -> StreamJob:
    """Classify each incoming image file and append its prediction.

    On the first run, the best model is pinned by copying it to ``output/model``. Later runs reuse it, so that a
    restart does not mix predictions from different models in one table.
    """
    spark = images.sparkSession
    pinned_model_path = f"{output}/model"
    is_restart = has_version(spark, pinned_model_path)
    model = best_model(spark, pinned_model_path if is_restart else models)
    if not is_restart:
        write_models(
            read_models(spark, models).filter(f"model_id = {model.model_id}"),
            pinned_model_path,
        )
    return build_append_job(inference.classify_images(images, model, backbone), output)


def training_progress(batches: DataFrame, output: str) -> StreamJob:
    """Maintain the running loss and accuracy per run and epoch, from a batch log with duplicate and late rows."""
    return build_upsert_job(runs.training_progress(batches), output, runs.EPOCH_KEYS)
