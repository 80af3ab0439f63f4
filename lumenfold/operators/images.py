"""Image preprocessing for neural networks: resizing, cropping, augmentation and normalisation.

An image is stored in the columns ``width``, ``height`` and ``pixels``; other columns pass through. Sizes, crop boxes
and random parameters are regular columns, so they can be inspected and are reproducible on task retry. Each operator
does all its pixel processing in a single Arrow stage with no shuffle.

Every operator passes its full result to an ``Output``. The default specs store it in a column. A spec that reduces
the result, such as a backbone, runs in the same stage, so the 600 KB tensor never has to leave the task.

Pipelines that produce network inputs send Python the smaller of the original image and its resized square, so at
most 150 KB per tensor leaves the JVM regardless of photo size.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from lumenfold import jvm
from lumenfold.functions import geometry
from lumenfold.functions.geometry import JITTER_FACTORS, Draws
from lumenfold.kernels import pixels
from lumenfold.operators.rows import Record, map_rows

# In pixels: the image's short side before the centre crop, and the side of the network's square input.
SHORT_SIDE = 256
CROP_SIDE = 224

TENSORS_PER_STACK = 8

IMAGE_COLUMNS = ("width", "height", "pixels")
EVAL_COLUMNS = ("resized_width", "resized_height", "center_left", "center_top")
BOX_COLUMNS = ("crop_left", "crop_top", "crop_width", "crop_height")
JITTER_COLUMNS = (*JITTER_FACTORS, "step_order")
AUGMENT_COLUMNS = (*BOX_COLUMNS, "flipped", "angle", *JITTER_COLUMNS)
VIEW_COLUMNS = ("is_square", *EVAL_COLUMNS, *AUGMENT_COLUMNS)


class Output(NamedTuple):
    """An operator's output: ``compute`` maps a (3, height, width) array and its row to the columns in ``schema``."""

    schema: str
    compute: Callable[[np.ndarray, Record], Record]


class Reducer(NamedTuple):
    """A network whose ``compute`` maps a batch of tensors to one vector each, for column ``name`` of type ``kind``.

    Set ``works_singly`` if the network does not benefit from batching. It then receives each tensor as soon as it is
    produced, without a copy and while it is still in the CPU cache.
    """

    name: str
    kind: str
    compute: Callable[[np.ndarray], np.ndarray]
    works_singly: bool = False

    def apply(self, tensors: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        tensors = iter(tensors)
        while batch := list(itertools.islice(tensors, TENSORS_PER_STACK)):
            yield from self.compute(np.stack(batch))


IMAGE_OUTPUT = Output(
    "pixels binary", lambda image, row: {"pixels": pixels.to_bytes(image)}
)
TENSOR_OUTPUT = Output(
    "tensor array<float>", lambda tensor, row: {"tensor": tensor.ravel()}
)


def filter_valid_images(pictures: DataFrame) -> DataFrame:
    """Keep rows with positive dimensions and exactly three bytes per pixel."""
    return pictures.filter(
        "width > 0 AND height > 0 AND length(pixels) = 3D * width * height"
    )


def with_eval_geometry(pictures: DataFrame) -> DataFrame:
    """Add the ``EVAL_COLUMNS`` required by ``eval_tensor``."""
    offsets = geometry.center_crop_offsets_sql(
        "resized_width", "resized_height", CROP_SIDE
    )
    return pictures.selectExpr("*", *geometry.resized_size_sql(SHORT_SIDE), *offsets)


def with_augmentation(pictures: DataFrame, draws: Draws) -> DataFrame:
    """Add the ``AUGMENT_COLUMNS`` required by ``augmented_tensor``."""
    return pictures.selectExpr(
        "*", f"inline(array({geometry.augmentation_params_sql(draws)}))"
    )


def downsize_large_images(pictures: DataFrame, is_augmented: bool | str) -> DataFrame:
    """Replace images with more than 224 x 224 pixels by a square crop of that size, and flag them with ``is_square``.

    Uses the resized crop box from ``with_augmentation`` where ``is_augmented`` is true, otherwise the centre crop from
    ``with_eval_geometry``. The JVM uses the same resampling algorithm that Python applies to the remaining images.
    """

    def build_axis_sql(dimension: str, edge: str) -> str:
        box_args = (f"crop_{edge}", f"crop_{dimension}", CROP_SIDE, 0, CROP_SIDE)
        center_args = (
            0,
            dimension,
            f"resized_{dimension}",
            f"center_{edge}",
            CROP_SIDE,
        )
        conditional_args = (
            f"if({is_augmented}, {box_arg}, {center_arg})"
            for box_arg, center_arg in zip(box_args, center_args)
        )
        axis_args = {True: box_args, False: center_args}.get(
            is_augmented, conditional_args
        )
        return f"struct({', '.join(f'bigint({arg})' for arg in axis_args)})"

    resample = jvm.function(
        pictures.sparkSession, "Resampler", "lumenfold_resample", "binary"
    )
    square = resample(
        "pixels",
        "width",
        expr(build_axis_sql("width", "left")),
        expr(build_axis_sql("height", "top")),
    )
    is_large = expr(f"width * height > {CROP_SIDE**2}")
    replacements = zip(IMAGE_COLUMNS, (CROP_SIDE, CROP_SIDE, square))
    columns = {
        name: when(is_large, value).otherwise(col(name)) for name, value in replacements
    }
    return pictures.withColumns({**columns, "is_square": is_large})


def picture_of(row: Record) -> np.ndarray:
    return pixels.from_bytes(row["pixels"], row["width"], row["height"])


def eval_tensor(row: Record) -> np.ndarray:
    """Resize, centre-crop and normalise an image. Only the pixels inside the crop are computed."""
    if row["is_square"]:
        return pixels.normalize(picture_of(row).astype(np.float32, order="C"))
    x_range = range(row["center_left"], row["center_left"] + CROP_SIDE)
    y_range = range(row["center_top"], row["center_top"] + CROP_SIDE)
    return pixels.normalize(
        pixels.resize(
            picture_of(row),
            row["resized_width"],
            row["resized_height"],
            x_range,
            y_range,
        )
    )


def augmented_tensor(row: Record) -> np.ndarray:
    """Crop, flip, rotate, jitter and normalise an image. The resize flips at no cost by reversing the column order."""
    if row["is_square"]:
        square = pixels.flip(picture_of(row), row["flipped"])
    else:
        square = pixels.resize(
            _crop_to_box(row),
            CROP_SIDE,
            CROP_SIDE,
            range(CROP_SIDE)[:: -1 if row["flipped"] else 1],
        )
    return pixels.normalize(_apply_jitter(pixels.rotate(square, row["angle"]), row))


def _crop_to_box(row: Record) -> np.ndarray:
    return pixels.crop(picture_of(row), *(row[column] for column in BOX_COLUMNS))


def _apply_jitter(image: np.ndarray, row: Record) -> np.ndarray:
    return pixels.apply_color_jitter(
        image, {factor[0]: row[factor] for factor in JITTER_FACTORS}, row["step_order"]
    )


def map_images(
    pictures: DataFrame,
    output: Output,
    transform: Callable[[Record], np.ndarray] = picture_of,
    param_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to each image and its ``param_columns``, and set ``width`` and ``height`` from the result."""

    def compute(row: Record) -> Record:
        result = transform(row)
        return {
            "width": result.shape[2],
            "height": result.shape[1],
            **output.compute(result, row),
        }

    return map_rows(
        pictures,
        compute,
        inputs=[*IMAGE_COLUMNS, *param_columns],
        outputs=f"width bigint, height bigint, {output.schema}",
        keep=[column for column in pictures.columns if column not in IMAGE_COLUMNS],
    )


def resize_images(
    pictures: DataFrame, short_side: int = SHORT_SIDE, output: Output = IMAGE_OUTPUT
) -> DataFrame:
    """Resize each image so that its short side is ``short_side``, using antialiased bilinear interpolation."""

    def transform(row: Record) -> np.ndarray:
        return pixels.resize(
            picture_of(row), row["resized_width"], row["resized_height"]
        )

    size_columns = ("resized_width", "resized_height")
    return map_images(
        pictures.selectExpr("*", *geometry.resized_size_sql(short_side)),
        output,
        transform,
        size_columns,
    ).drop(*size_columns)


def center_crop(
    pictures: DataFrame, side: int = CROP_SIDE, output: Output = IMAGE_OUTPUT
) -> DataFrame:
    """Crop each image to its central square, padding with black if the image is too small."""

    def transform(row: Record) -> np.ndarray:
        return pixels.crop(
            picture_of(row), row["center_left"], row["center_top"], side, side
        )

    params_df = pictures.selectExpr(
        "*", *geometry.center_crop_offsets_sql("width", "height", side)
    )
    return map_images(params_df, output, transform, ["center_left", "center_top"])


def normalize_images(pictures: DataFrame, output: Output = TENSOR_OUTPUT) -> DataFrame:
    """Convert each image to a channel-first tensor with the standard colour normalisation."""
    return map_images(pictures, output, lambda row: pixels.normalize(picture_of(row)))


def random_crop(
    pictures: DataFrame,
    draws: Draws = Draws(),
    side: int = CROP_SIDE,
    output: Output = IMAGE_OUTPUT,
) -> DataFrame:
    """Crop a random box covering 75 to 100 percent of each image and resize it to a square."""
    params_df = pictures.selectExpr(
        "*", f"inline(array({geometry.random_crop_sql(draws)}))"
    )
    return map_images(
        params_df,
        output,
        lambda row: pixels.resize(_crop_to_box(row), side, side),
        BOX_COLUMNS,
    )


def random_flip(
    pictures: DataFrame, draws: Draws = Draws(), output: Output = IMAGE_OUTPUT
) -> DataFrame:
    """Flip each image horizontally with probability 0.5."""
    params_df = pictures.selectExpr("*", geometry.random_flip_sql(draws))
    return map_images(
        params_df,
        output,
        lambda row: pixels.flip(picture_of(row), row["flipped"]),
        ["flipped"],
    )


def random_rotation(
    pictures: DataFrame, draws: Draws = Draws(), output: Output = IMAGE_OUTPUT
) -> DataFrame:
    """Rotate each image by up to 15 degrees in either direction, preserving its size."""
    params_df = pictures.selectExpr("*", geometry.random_rotation_sql(draws))
    return map_images(
        params_df,
        output,
        lambda row: pixels.rotate(picture_of(row), row["angle"]),
        ["angle"],
    )


def color_jitter(
    pictures: DataFrame, draws: Draws = Draws(), output: Output = IMAGE_OUTPUT
) -> DataFrame:
    """Adjust brightness, contrast and saturation by up to 20 percent each, in random order."""
    params_df = pictures.selectExpr("*", *geometry.color_jitter_sql(draws))
    return map_images(
        params_df,
        output,
        lambda row: np.rint(_apply_jitter(picture_of(row), row)),
        JITTER_COLUMNS,
    )


def eval_tensors(pictures: DataFrame, output: Output = TENSOR_OUTPUT) -> DataFrame:
    """Build each image's 3 x 224 x 224 evaluation tensor: resized, centre-cropped and normalised."""
    downsized_df = downsize_large_images(with_eval_geometry(pictures), False)
    return map_images(
        downsized_df, output, eval_tensor, ["is_square", *EVAL_COLUMNS]
    ).drop("is_square")


def augmented_tensors(
    pictures: DataFrame, draws: Draws = Draws(), output: Output = TENSOR_OUTPUT
) -> DataFrame:
    """Build each image's augmented 3 x 224 x 224 training tensor for one epoch."""
    downsized_df = downsize_large_images(with_augmentation(pictures, draws), True)
    return map_images(
        downsized_df, output, augmented_tensor, ["is_square", *AUGMENT_COLUMNS]
    ).drop("is_square")


def reduce_images(pictures: DataFrame, reducer: Reducer) -> DataFrame:
    """Replace each image with the vector that ``reducer`` computes from its evaluation tensor (``eval_tensors``)."""
    passthrough_columns = [
        column for column in pictures.columns if column not in IMAGE_COLUMNS
    ]
    downsized_df = downsize_large_images(with_eval_geometry(pictures), False)
    return _apply_reducer(
        downsized_df,
        eval_tensor,
        ["is_square", *EVAL_COLUMNS],
        reducer,
        passthrough_columns,
    )


def reduce_views(
    pictures: DataFrame,
    draws: Draws,
    epochs: range,
    reducer: Reducer,
    include_eval: bool | str = True,
) -> DataFrame:
    """Return each image's key with one vector per view: evaluation (``epoch`` 0) and augmented (each of ``epochs``).

    The evaluation view is produced only where ``include_eval`` is true, and the augmented views only where the
    ``is_augmented`` column is true. Each image is decoded once for all its views.
    """
    epochs_sql = f"filter(array({', '.join(map(str, [0, *epochs]))}), epoch -> if(epoch = 0, {include_eval}, is_augmented))"
    params_sql = geometry.augmentation_params_sql(
        draws._replace(epoch="epoch"), "epoch AS epoch"
    )
    filtered_df = pictures.filter(
        f"({include_eval}) OR is_augmented AND {bool(epochs)}"
    )
    params_df = with_eval_geometry(filtered_df).selectExpr(
        "*", f"transform({epochs_sql}, epoch -> {params_sql}) AS choices"
    )
    # Use inline_outer: with inline, the optimiser infers a filter that decodes each image a second time.
    views_df = downsize_large_images(
        params_df.selectExpr("* EXCEPT (choices)", "inline_outer(choices)"), "epoch > 0"
    )

    def preprocess(row: Record) -> np.ndarray:
        return augmented_tensor(row) if row["epoch"] else eval_tensor(row)

    return _apply_reducer(
        views_df, preprocess, ["epoch", *VIEW_COLUMNS], reducer, [draws.key, "epoch"]
    )


def _apply_reducer(
    pictures: DataFrame,
    preprocess: Callable[[Record], np.ndarray],
    param_columns: Sequence[str],
    reducer: Reducer,
    passthrough_columns: list[str],
) -> DataFrame:
    map_kwargs = {
        "inputs": [*IMAGE_COLUMNS, *param_columns],
        "outputs": f"{reducer.name} {reducer.kind}",
        "keep": passthrough_columns,
    }
    if reducer.works_singly:
        return map_rows(
            pictures,
            lambda row: {reducer.name: reducer.compute(preprocess(row)[None])[0]},
            **map_kwargs,
        )
    return map_rows(
        pictures,
        lambda row: {"tensor": preprocess(row)},
        **map_kwargs,
        finish=lambda rows: [
            {reducer.name: vector}
            for vector in reducer.apply(row["tensor"] for row in rows)
        ],
    )
