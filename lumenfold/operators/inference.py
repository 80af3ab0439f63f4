"""Join label rows to images or features, and run inference with backbones and classification heads.

Model weights are serialised in the task closure, which Spark broadcasts when it is large. Their size depends only
on the model and does not grow with the data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from lumenfold.functions.labels import decode_label, image_path
from lumenfold.functions.numbers import argmax, is_finite_vector
from lumenfold.kernels.network import compute_head_logits
from lumenfold.models import Backbone, Model, PatchBackbone
from lumenfold.operators.dataset import LABEL_KEY
from lumenfold.operators.decoding import decode_or_black
from lumenfold.operators.distribution import (
    join_files,
    lookup_join,
    repartition_if_small,
)
from lumenfold.operators.images import Reducer, reduce_images
from lumenfold.session import ship_package
from lumenfold.sources.folders import get_content_source_column

# Small enough for a chunk's hidden-layer activations to fit in the CPU cache.
ROWS_PER_CHUNK = 128


def attach_images(
    labels_df: DataFrame, images_df: DataFrame, row_key: Sequence[str] = LABEL_KEY
) -> DataFrame:
    """Inner-join label rows to their full decoded images, falling back to a black image if decoding fails.

    Only labelled files are decoded, once each, and pixels are never shuffled. File contents are not shuffled either
    if they are in an image store or the labels are small enough to broadcast.
    """
    files_df = images_df.select("file_name", get_content_source_column(images_df))
    return join_files(
        labels_df.withColumn("file_name", image_path()),
        files_df,
        "file_name",
        row_key,
        decode_or_black,
    )


def filter_valid_features(features_df: DataFrame, n_features: int) -> DataFrame:
    """Keep rows with a complete, finite feature vector, deduplicated by ``photo_id``."""
    return features_df.filter(is_finite_vector("features", n_features)).dropDuplicates(
        ["photo_id"]
    )


def attach_features(
    labels_df: DataFrame,
    features_df: DataFrame,
    n_features: int,
    row_key: Sequence[str] = LABEL_KEY,
) -> DataFrame:
    """Inner-join label rows to their valid cached ``features`` on ``photo_id``."""
    return lookup_join(
        labels_df,
        filter_valid_features(features_df.select("photo_id", "features"), n_features),
        "photo_id",
        row_key,
    )


def make_feature_reducer(backbone: Backbone) -> Reducer:
    skip_batching = isinstance(backbone, PatchBackbone)
    return Reducer(
        "features",
        "array<float>",
        lambda tensors: np.float32(backbone.embed(tensors)),
        skip_batching,
    )


def embed_images(images_df: DataFrame, backbone: Backbone) -> DataFrame:
    """Replace each file's ``content`` with ``is_fallback`` and the ``features`` of its preprocessed image."""
    return _decode_and_reduce(images_df, make_feature_reducer(backbone))


def classify_images(
    images_df: DataFrame, model: Model, backbone: Backbone | None = None
) -> DataFrame:
    """Replace each file's ``content`` with ``is_fallback`` and the prediction columns, in batch or streaming mode.

    A head-only model requires the ``backbone`` it was trained on.
    """
    resolved_backbone = model.backbone(backbone)
    head = model.head()
    scorer = Reducer(
        "logits",
        "array<double>",
        lambda tensors: compute_head_logits(head, resolved_backbone.embed(tensors)),
    )
    return _with_prediction(_decode_and_reduce(images_df, scorer), model)


def predict_classes(features_df: DataFrame, model: Model) -> DataFrame:
    """Replace ``features``, which must be valid, with predictions from the model's head in double precision."""
    ship_package(features_df.sparkSession)
    head = model.head()
    n_features = model.n_features
    n_classes = len(model.classes)

    @arrow_udf("array<double>")
    def logits(features: pa.Array) -> pa.Array:
        vectors = features.flatten().to_numpy().reshape(-1, n_features)
        chunks = np.array_split(vectors, 1 + len(vectors) // ROWS_PER_CHUNK)
        values = np.concatenate([compute_head_logits(head, chunk) for chunk in chunks])
        return pa.FixedSizeListArray.from_arrays(values.ravel(), n_classes).cast(
            pa.list_(pa.float64())
        )

    return _with_prediction(
        features_df.withColumn("logits", logits("features")).drop("features"), model
    )


def _decode_and_reduce(images_df: DataFrame, reducer: Reducer) -> DataFrame:
    return reduce_images(
        decode_or_black(repartition_if_small(images_df, "file_name")), reducer
    )


def _with_prediction(scored_df: DataFrame, model: Model) -> DataFrame:
    """Append the prediction columns: ``model_id``, ``logits``, ``prediction`` (first argmax) and ``class_name``."""
    return scored_df.select(
        expr("* EXCEPT (logits)"),
        expr(f"{model.model_id}L AS model_id"),
        "logits",
        argmax().alias("prediction"),
        decode_label("prediction", model.classes).alias("class_name"),
    )
