"""Forward and backward passes of the classifier for one batch: a patch backbone followed by a two-layer head.

Backbone: feature j is the mean, over a tensor's 16 x 16 patches, of ``relu(patch_weight[j] . patch + patch_bias[j])``.
Head: dropout, linear (``hidden_weight``), ReLU, dropout, linear (``out_weight``).
"""

import numpy as np

Weights = dict[str, np.ndarray]

BACKBONE_TENSORS = ("patch_weight", "patch_bias")
HEAD_TENSORS = ("hidden_weight", "hidden_bias", "out_weight", "out_bias")

PATCH_SIZE = 16

# Size of the head's hidden layer, and the dropout rates before and after it.
HIDDEN_UNITS = 512
FEATURE_DROPOUT, HIDDEN_DROPOUT = 0.3, 0.2


def init_head_weights(n_features: int, n_classes: int, seed: int) -> Weights:
    """Initialise each layer of the head uniformly within ``+/- 1 / sqrt(fan_in)``."""
    rng = np.random.default_rng(seed)

    def sample_uniform(fan_in: int, *shape: int) -> np.ndarray:
        return (rng.uniform(-1, 1, shape) / fan_in**0.5).astype(np.float32)

    return {
        "hidden_weight": sample_uniform(n_features, HIDDEN_UNITS, n_features),
        "hidden_bias": sample_uniform(n_features, HIDDEN_UNITS),
        "out_weight": sample_uniform(HIDDEN_UNITS, n_classes, HIDDEN_UNITS),
        "out_bias": sample_uniform(HIDDEN_UNITS, n_classes),
    }


def to_patches(tensor: np.ndarray) -> np.ndarray:
    """Split a tensor into patches, one per row, each flattened in (channel, row, column) order."""
    channels, height, width = tensor.shape
    # Each row of a patch stays contiguous, so view it as a single element for the transpose.
    patch_rows = np.ascontiguousarray(tensor).view(f"V{PATCH_SIZE * tensor.itemsize}")
    grid = patch_rows.reshape(
        channels, height // PATCH_SIZE, PATCH_SIZE, width // PATCH_SIZE
    )
    return (
        grid.transpose(1, 3, 0, 2)
        .copy()
        .view(tensor.dtype)
        .reshape(-1, channels * PATCH_SIZE**2)
    )


def compute_patch_activations(weights: Weights, patches: np.ndarray) -> np.ndarray:
    """Return the backbone's ReLU activations for each patch. Their mean is the image's feature vector."""
    preactivations = patches @ weights["patch_weight"].T
    preactivations += weights["patch_bias"]
    return np.maximum(preactivations, 0, out=preactivations)


def compute_head_logits(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Compute logits without dropout, in the precision of the inputs."""
    hidden = np.maximum(
        features @ weights["hidden_weight"].T + weights["hidden_bias"], 0
    )
    return hidden @ weights["out_weight"].T + weights["out_bias"]


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray, class_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a batch's class-weighted mean cross-entropy and its gradient with respect to the logits."""
    rows = np.arange(len(labels))
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    sample_weights = class_weights[labels] / class_weights[labels].sum()
    gradient = np.exp(log_probs)
    gradient[rows, labels] -= 1
    return (
        float(-log_probs[rows, labels] @ sample_weights),
        gradient * sample_weights[:, None],
    )


def compute_head_gradients(
    weights: Weights,
    features: np.ndarray,
    labels: np.ndarray,
    class_weights: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float, Weights, np.ndarray]:
    """Run a forward and backward pass with dropout. Return the logits, loss, head gradients and feature gradients."""
    feature_mask = _dropout_mask(rng, features.shape, FEATURE_DROPOUT)
    inputs = features * feature_mask
    preactivations = inputs @ weights["hidden_weight"].T + weights["hidden_bias"]
    hidden_mask = _dropout_mask(rng, preactivations.shape, HIDDEN_DROPOUT) * (
        preactivations > 0
    )
    hidden = preactivations * hidden_mask
    logits = hidden @ weights["out_weight"].T + weights["out_bias"]

    loss, grad_logits = cross_entropy(logits, labels, class_weights)
    grad_preactivations = (grad_logits @ weights["out_weight"]) * hidden_mask
    gradients = {
        "hidden_weight": grad_preactivations.T @ inputs,
        "hidden_bias": grad_preactivations.sum(axis=0),
        "out_weight": grad_logits.T @ hidden,
        "out_bias": grad_logits.sum(axis=0),
    }
    return (
        logits,
        loss,
        gradients,
        (grad_preactivations @ weights["hidden_weight"]) * feature_mask,
    )


def compute_backbone_gradients(
    patches: list[np.ndarray], activations: list[np.ndarray], grad_features: np.ndarray
) -> Weights:
    """Accumulate the backbone's gradients from each image's patches, activations and feature gradient."""
    grad_weight = grad_bias = 0
    for image_patches, image_activations, gradient in zip(
        patches, activations, grad_features
    ):
        grad_preactivations = (image_activations > 0) * (
            gradient / len(image_activations)
        )
        grad_weight += image_patches.T @ grad_preactivations
        grad_bias += grad_preactivations.sum(axis=0)
    return {"patch_weight": grad_weight.T, "patch_bias": grad_bias}


def _dropout_mask(
    rng: np.random.Generator, shape: tuple[int, ...], rate: float
) -> np.ndarray:
    return (rng.random(shape, np.float32) >= rate) * np.float32(1 / (1 - rate))
