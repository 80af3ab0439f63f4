"""Output specs that compute summary statistics of an image or tensor, for sanity-checking preprocessing steps."""

import hashlib

import numpy as np

from lumenfold.kernels import pixels
from lumenfold.operators.images import Output
from lumenfold.operators.rows import Record


def combine_outputs(*outputs: Output) -> Output:
    """Combine several output specs into one that emits all their columns."""

    def compute(result: np.ndarray, row: Record) -> Record:
        return {
            name: value
            for output in outputs
            for name, value in output.compute(result, row).items()
        }

    return Output(", ".join(output.schema for output in outputs), compute)


def make_channel_means_output(corner_divisor: int) -> Output:
    """Build a spec for the per-channel means and the mean of the top-left ``1 / corner_divisor`` of each dimension."""

    def compute(result: np.ndarray, row: Record) -> Record:
        corner_height, corner_width = (
            -(-side // corner_divisor) for side in result.shape[1:]
        )
        means = {
            f"mean_{name}": float(channel.mean())
            for name, channel in zip("rgb", result)
        }
        return {
            **means,
            "corner_mean": float(result[:, :corner_height, :corner_width].mean()),
        }

    return Output(
        "mean_r double, mean_g double, mean_b double, corner_mean double", compute
    )


def _compute_mean_value(picture: np.ndarray, row: Record) -> Record:
    return {"mean_value": picture.mean(dtype=np.float64)}


def _extract_diagonal(picture: np.ndarray, row: Record) -> Record:
    return {"diagonal": picture.diagonal(axis1=1, axis2=2).T.ravel().astype(np.int32)}


def _compute_md5(picture: np.ndarray, row: Record) -> Record:
    return {
        "pixels_md5": hashlib.md5(
            pixels.to_bytes(picture), usedforsecurity=False
        ).hexdigest()
    }


def _count_filled_pixels(picture: np.ndarray, row: Record) -> Record:
    return {
        "n_filled": np.count_nonzero(
            pixels.rotate(np.ones_like(picture[:1]), row["angle"]) == 0
        )
    }


def _profile_tensor(tensor: np.ndarray, row: Record) -> Record:
    channel_rms = np.sqrt(np.square(tensor, dtype=np.float64).mean(axis=(1, 2)))
    return {
        "n_values": tensor.size,
        **{f"rms_{name}": rms for name, rms in zip("rgb", channel_rms)},
        "diagonal": tensor.diagonal(axis1=1, axis2=2).flatten(),
    }


MEAN_VALUE_OUTPUT = Output("mean_value double", _compute_mean_value)
"""The mean pixel value across all channels."""

DIAGONAL_OUTPUT = Output("diagonal array<int>", _extract_diagonal)
"""The RGB values of the pixels on the main diagonal: (0, 0), (1, 1) and so on."""

MD5_OUTPUT = Output("pixels_md5 string", _compute_md5)
"""The MD5 hex digest of the pixel bytes."""

FILLED_PIXELS_OUTPUT = Output("n_filled bigint", _count_filled_pixels)
"""The number of pixels filled with black by a rotation."""

TENSOR_PROFILE_OUTPUT = Output(
    "n_values bigint, rms_r double, rms_g double, rms_b double, diagonal array<float>",
    _profile_tensor,
)
"""A tensor's element count, per-channel root mean square, and concatenated channel diagonals."""
