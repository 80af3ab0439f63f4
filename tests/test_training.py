"""Test model training: gradient computation, the sharded training loop, checkpoints and held-out accuracy."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from lumenfold import schemas
from lumenfold.kernels import network
from lumenfold.operators.dataset import stratified_split
from lumenfold.sources.tables import read_table

METRIC_COLUMNS = schemas.column_names(schemas.METRIC_FIELDS_SCHEMA)


def read_labels_and_features(spark, data_dir):
    return read_table(spark, data_dir, "photo_labels"), read_table(
        spark, data_dir, "photo_features"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: np.float64(value)
        for name, value in network.init_head_weights(5, 6, seed=1).items()
    }
    weights |= {
        "patch_weight": rng.normal(size=(5, 12)),
        "patch_bias": rng.normal(size=5),
    }
    image_patches = list(rng.normal(size=(4, 7, 12)))
    labels = np.array([0, 5, 5, 2])
    class_weights = rng.uniform(1, 3, 6)

    def compute_loss_and_gradients(weights):
        activations = [
            network.compute_patch_activations(weights, patches)
            for patches in image_patches
        ]
        fixed_dropout_rng = np.random.default_rng(2)
        _, loss, gradients, feature_gradients = network.compute_head_gradients(
            weights,
            np.mean(activations, axis=1),
            labels,
            class_weights,
            fixed_dropout_rng,
        )
        return loss, gradients | network.compute_backbone_gradients(
            image_patches, activations, feature_gradients
        )

    for name, gradient in compute_loss_and_gradients(weights)[1].items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradients({**weights, name: weights[name] + sign * delta})[
                0
            ]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=0
        )
