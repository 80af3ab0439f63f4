"""Reference image transforms on (height, width, 3) arrays, computed in double precision without rounding."""

import cmath
import math

import numpy as np

CROP_SIZE = 224


def row_to_image(row):
    return (
        np.frombuffer(row["pixels"], np.uint8)
        .reshape(row["height"], row["width"], 3)
        .astype(float)
    )


def resize(image, width, height):
    def compute_weights(input_size, output_size):
        scale = input_size / output_size
        distances = np.abs(
            np.subtract.outer(
                (np.arange(output_size) + 0.5) * scale, np.arange(input_size) + 0.5
            )
        )
        triangle_weights = np.clip(1 - distances / max(1, scale), 0, None)
        return triangle_weights / triangle_weights.sum(axis=1, keepdims=True)

    y_weights = compute_weights(image.shape[0], height)
    x_weights = compute_weights(image.shape[1], width)
    return np.stack(
        [y_weights @ image[..., channel] @ x_weights.T for channel in range(3)], axis=-1
    )


def crop_square(image, left, top):
    padded = np.pad(image, ((CROP_SIZE, CROP_SIZE), (CROP_SIZE, CROP_SIZE), (0, 0)))
    return padded[
        top + CROP_SIZE : top + 2 * CROP_SIZE, left + CROP_SIZE : left + 2 * CROP_SIZE
    ]


def rotate(image, angle):
    """Rotate counter-clockwise by ``angle`` degrees, using complex coordinates with the imaginary axis pointing up."""
    height, width, _ = image.shape
    rows, columns = np.indices((height, width)) + 0.5
    source_coords = (columns - width / 2 + 1j * (height / 2 - rows)) * cmath.exp(
        -1j * math.radians(angle)
    )
    x = np.floor(source_coords.real + width / 2).astype(int)
    y = np.floor(height / 2 - source_coords.imag).astype(int)
    in_bounds = (0 <= x) & (x < width) & (0 <= y) & (y < height)
    rotated = np.zeros_like(image)
    rotated[in_bounds] = image[y[in_bounds], x[in_bounds]]
    return rotated


def color_jitter(image, params):
    for step in params["step_order"]:
        grey = image @ [0.299, 0.587, 0.114]
        blends = {
            "b": ("brightness", 0),
            "c": ("contrast", grey.mean()),
            "s": ("saturation", grey[..., None]),
        }
        name, base = blends[step]
        image = np.clip(params[name] * image + (1 - params[name]) * base, 0, 255)
    return image


def normalize(image):
    return ((image / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]).transpose(
        2, 0, 1
    )


def crop_and_resize(image, box):
    rows = slice(box["crop_top"], box["crop_top"] + box["crop_height"])
    columns = slice(box["crop_left"], box["crop_left"] + box["crop_width"])
    return resize(image[rows, columns], CROP_SIZE, CROP_SIZE)


def eval_transform(image):
    height, width = (256 * side // min(image.shape[:2]) for side in image.shape[:2])
    return normalize(
        crop_square(
            resize(image, width, height),
            round((width - CROP_SIZE) / 2),
            round((height - CROP_SIZE) / 2),
        )
    )


def augment_transform(image, params):
    cropped = crop_and_resize(image, params)
    return normalize(
        color_jitter(
            rotate(
                np.fliplr(cropped) if params["flipped"] else cropped, params["angle"]
            ),
            params,
        )
    )


def features(tensor, saved_model):
    kernels = np.reshape(saved_model["patch_weight"], (64, 3, 16, 16))
    patches = [
        tensor[:, y : y + 16, x : x + 16]
        for y in range(0, CROP_SIZE, 16)
        for x in range(0, CROP_SIZE, 16)
    ]
    return np.maximum(
        0, np.einsum("pcyx,fcyx->pf", patches, kernels) + saved_model["patch_bias"]
    ).mean(axis=0)


def logits(vector, saved_model):
    hidden = np.maximum(
        0,
        np.reshape(saved_model["hidden_weight"], (512, 64)) @ vector
        + saved_model["hidden_bias"],
    )
    return (
        np.reshape(saved_model["out_weight"], (6, 512)) @ hidden
        + saved_model["out_bias"]
    )
