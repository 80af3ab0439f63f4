"""Pixel operations on a single image, stored as an array of shape (3, height, width) with values from 0 to 255.

Sizes, crop boxes and random parameters are computed upstream by Spark expressions; everything here is deterministic.
Stored images are uint8 and are never mutated. Intermediate images are float32 and may be overwritten in place by the
next transform, which keeps a chain of transforms within a core's cache.
"""

import functools
import math
from collections.abc import Mapping

import numpy as np

# Standard colour normalisation statistics and greyscale conversion weights, in RGB order.
CHANNEL_MEANS = np.array([0.485, 0.456, 0.406]).reshape(3, 1, 1)
CHANNEL_STDS = np.array([0.229, 0.224, 0.225]).reshape(3, 1, 1)
GREY_WEIGHTS = np.array([0.299, 0.587, 0.114], np.float32)

BAND_SOURCES, BAND_OUTPUTS = 32, 64

# A pixel's three bytes fit exactly in the 24-bit significand of a float32.
CHANNEL_PACKING_WEIGHTS = np.array([1, 1 << 8, 1 << 16], np.float32)

# The C allocator returns freed tensor-sized blocks to the OS until a larger block has been freed. Allocating and
# freeing one up front saves about 500 page faults per image, which is a third of the time spent in this module.
np.empty(30 << 20, np.uint8)


def from_bytes(pixels: bytes, width: int, height: int) -> np.ndarray:
    return np.frombuffer(pixels, np.uint8).reshape(height, width, 3).transpose(2, 0, 1)


def to_bytes(image: np.ndarray) -> bytes:
    return np.stack(image.astype(np.uint8, copy=False), axis=-1).tobytes()


def resize(
    image: np.ndarray,
    width: int,
    height: int,
    columns: range | None = None,
    rows: range | None = None,
) -> np.ndarray:
    """Resize with antialiased bilinear resampling. If given, only ``columns`` and ``rows`` are computed, in order."""
    columns = columns or range(width)
    rows = rows or range(height)
    source_width = image.shape[2]
    channel_rows = _resize_vertical(image, height, rows).reshape(-1, source_width)
    resized = np.empty((3 * len(rows), len(columns)), np.float32)
    for output_slice, source_slice, weights in _compute_weight_bands(
        source_width, width, columns
    ):
        np.matmul(channel_rows[:, source_slice], weights, out=resized[:, output_slice])
    return np.rint(resized, out=resized).reshape(3, len(rows), len(columns))


def _resize_vertical(image: np.ndarray, height: int, rows: range) -> np.ndarray:
    """Resize vertically. Deinterleaving channels is slow, so it runs on the input or output, whichever is shorter."""
    _, source_height, width = image.shape
    bands = _compute_weight_bands(source_height, height, rows)
    if source_height < len(rows):
        channels = image.astype(np.float32, order="C")
        resized = np.empty((3, len(rows), width), np.float32)
        for output_slice, source_slice, weights in bands:
            np.matmul(
                weights.T, channels[:, source_slice], out=resized[:, output_slice]
            )
        return resized
    interleaved = image.transpose(1, 2, 0)
    resized = np.empty((len(rows), 3 * width), np.float32)
    for output_slice, source_slice, weights in bands:
        np.matmul(
            weights.T,
            interleaved[source_slice].astype(np.float32).reshape(len(weights), -1),
            out=resized[output_slice],
        )
    return resized.reshape(len(rows), width, 3).transpose(2, 0, 1)


@functools.lru_cache(maxsize=1024)
def _compute_weight_bands(
    source_side: int, output_side: int, outputs: range
) -> list[tuple[slice, slice, np.ndarray]]:
    """Compute triangle filter weights for one axis, split into output bands that each read a short source range."""
    scale = source_side / output_side
    radius = max(1.0, scale)
    band_size = max(1, min(BAND_OUTPUTS, int(BAND_SOURCES / scale)))
    bands = []
    for start in range(0, len(outputs), band_size):
        output_slice = slice(start, start + band_size)
        centres = (np.array(outputs[output_slice]) + 0.5) * scale
        first = max(0, int(centres.min() - radius))
        stop = min(source_side, math.ceil(centres.max() + radius))
        weights = np.maximum(
            0, 1 - np.abs(np.arange(first, stop)[:, None] + 0.5 - centres) / radius
        )
        bands.append(
            (
                output_slice,
                slice(first, stop),
                (weights / weights.sum(axis=0)).astype(np.float32),
            )
        )
    return bands


def crop(image: np.ndarray, left: int, top: int, width: int, height: int) -> np.ndarray:
    """Crop the image to a box, padding any out-of-bounds area with black."""
    cropped = image[:, max(top, 0) : top + height, max(left, 0) : left + width]
    if cropped.shape[1:] == (height, width):
        return cropped
    pad_top, pad_left = max(-top, 0), max(-left, 0)
    pad_bottom = height - pad_top - cropped.shape[1]
    pad_right = width - pad_left - cropped.shape[2]
    return np.pad(cropped, ((0, 0), (pad_top, pad_bottom), (pad_left, pad_right)))


def flip(image: np.ndarray, flipped: bool) -> np.ndarray:
    return image[:, :, ::-1] if flipped else image


def rotate(image: np.ndarray, angle: float) -> np.ndarray:
    """Rotate counter-clockwise about the centre by ``angle`` degrees (nearest neighbour, same size, black fill).

    Values must be whole numbers, because each pixel's channels are packed into one number for a single lookup.
    """
    n_channels, height, width = image.shape
    values = image.astype(np.float32, order="C", copy=False)
    packed = CHANNEL_PACKING_WEIGHTS[:n_channels] @ values.reshape(n_channels, -1)
    source_indices, in_bounds = _compute_rotation_indices(width, height, angle)
    packed = packed.take(source_indices, mode="clip").astype(np.int32)
    packed *= in_bounds
    rotated = (
        values if image.dtype == np.float32 else np.empty(image.shape, image.dtype)
    )
    for channel in rotated[:-1]:
        channel[:] = packed & 255
        packed >>= 8
    rotated[-1] = packed
    return rotated


def _compute_rotation_indices(
    width: int, height: int, angle: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat source index of each pixel in the rotated image, and a mask of those that are in bounds."""
    cos = math.cos(math.radians(angle))
    sin = math.sin(math.radians(angle))
    dx = np.arange(width) + 0.5 - width / 2
    dy = (np.arange(height) + 0.5 - height / 2)[:, None]
    x = np.float32(cos * dx + width / 2) - np.float32(sin * dy)
    y = np.float32(sin * dx + height / 2) + np.float32(cos * dy)
    x = np.floor(x, out=x).astype(np.int32)
    y = np.floor(y, out=y).astype(np.int32)
    # Viewed as unsigned, negative coordinates wrap to large values, so one comparison checks both bounds.
    in_bounds = (x.view(np.uint32) < width) & (y.view(np.uint32) < height)
    y *= width
    y += x
    return y, in_bounds


def apply_color_jitter(
    image: np.ndarray, factors: Mapping[str, float], step_order: str
) -> np.ndarray:
    """Adjust brightness (``b``), contrast (``c``) and saturation (``s``) in the given order, without rounding."""
    values = image.astype(np.float32, order="C", copy=False).reshape(3, -1)
    for step in step_order:
        factor = factors[step]
        if step == "s":
            values = (
                factor * np.eye(3, dtype=np.float32) + (1 - factor) * GREY_WEIGHTS
            ) @ values
        elif step == "c":
            shift = (1 - factor) * (GREY_WEIGHTS @ values).mean()
            values *= factor
            values += shift
        else:
            values *= factor
        if factor > 1:
            np.clip(values, 0, 255, out=values)
    return values.reshape(image.shape)


def normalize(image: np.ndarray) -> np.ndarray:
    """Return ``(value / 255 - mean) / std`` as a channel-first float32 tensor, correctly rounded for uint8 input."""
    dtype = np.float64 if image.dtype == np.uint8 else np.float32
    tensor = image.astype(dtype, order="C", copy=False)
    tensor -= dtype(255 * CHANNEL_MEANS)
    tensor *= dtype(1 / (255 * CHANNEL_STDS))
    return tensor.astype(np.float32, copy=False)
