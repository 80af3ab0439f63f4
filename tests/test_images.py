"""Test image preprocessing transforms pixel by pixel against reference implementations."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pytest

from lumenfold import schemas
from lumenfold.operators import images
from lumenfold.plans import pictures as plans
from lumenfold.sources.tables import read_table, table_path
from tests.support import slow_pictures as slow
from tests.support.image_files import make_noise_image
from tests.support.rows import assert_same_rows, collect_by_key

SIZES = [
    (1, 1),
    (3, 2),
    (2, 40),
    (90, 7),
    (50, 60),
    (224, 224),
    (341, 256),
    (227, 229),
    (221, 300),
    (900, 700),
]
IMAGES = [make_noise_image(*size) for size in SIZES] + [
    np.full((9, 5, 3), (0, 77, 255), np.uint8)
]
# Synthetic rows that simulate decode failures.
INVALID_IMAGES = [
    (None, None, None),
    (2, 2, None),
    (2, 2, bytes(11)),
    (0, 0, b""),
    (-1, -1, bytes(3)),
    (2**40, 2**40, b""),
]
ROUNDING_TOLERANCE = 0.501


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [
        (image.shape[1], image.shape[0], image.tobytes()) for image in IMAGES
    ] + INVALID_IMAGES
    data_dir = str(tmp_path_factory.mktemp("pictures"))
    df = spark.createDataFrame(
        [(photo_id, *row) for photo_id, row in enumerate(rows)],
        schemas.RGB_IMAGES_SCHEMA,
    )
    df.write.parquet(table_path(data_dir, "rgb_images"))
    return data_dir


@pytest.fixture(scope="module")
def results(spark, tables):
    """Return a function that runs an operator and yields (source image, full output, summary query row) per image."""

    def run(operator):
        outputs = collect_by_key(
            operator(
                images.filter_valid_images(read_table(spark, tables, "rgb_images"))
            ),
            "photo_id",
        )
        summaries = collect_by_key(
            getattr(plans, operator.__name__)(spark, tables), "photo_id"
        )
        assert set(outputs) == set(summaries) == set(range(len(IMAGES)))
        for photo_id, source in enumerate(IMAGES):
            row, summary = outputs[photo_id], summaries[photo_id].asDict()
            if "tensor" in row:
                yield source.astype(float), np.reshape(
                    row.tensor, (3, row.height, row.width)
                ), summary
                continue
            result = slow.row_to_image(row)
            diagonal = [
                value
                for i in range(min(row.width, row.height))
                for value in result[i, i]
            ]
            assert summary["mean_value"] == pytest.approx(result.mean())
            assert summary.get("diagonal", diagonal) == diagonal
            assert summary.get("pixels_md5") in (
                None,
                hashlib.md5(row.pixels).hexdigest(),
            )
            yield source.astype(float), result, summary

    return run


def test_resize(results):
    for source, result, summary in results(images.resize_images):
        height, width = (
            256 * side // min(source.shape[:2]) for side in source.shape[:2]
        )
        assert (summary["width"], summary["height"]) == (width, height)
        np.testing.assert_allclose(
            result, slow.resize(source, width, height), atol=ROUNDING_TOLERANCE
        )


def test_center_crop(results):
    for source, result, summary in results(images.center_crop):
        top, left = (
            round((side - 224) / 2) if side >= 224 else -((224 - side) // 2)
            for side in source.shape[:2]
        )
        assert (summary["crop_left"], summary["crop_top"]) == (left, top)
        np.testing.assert_array_equal(result, slow.crop_square(source, left, top))


def test_normalize(results):
    for source, tensor, summary in results(images.normalize_images):
        expected = slow.normalize(source)
        np.testing.assert_allclose(tensor, expected, rtol=2e-7, atol=1e-9)
        assert summary["n_values"] == expected.size
        assert [summary[f"rms_{name}"] for name in "rgb"] == pytest.approx(
            np.sqrt((expected**2).mean(axis=(1, 2)))
        )
        assert summary["diagonal"] == [
            channel[i, i] for channel in tensor for i in range(min(source.shape[:2]))
        ]


def test_random_crop(results):
    for source, result, summary in results(images.random_crop):
        np.testing.assert_allclose(
            result, slow.crop_and_resize(source, summary), atol=ROUNDING_TOLERANCE
        )


def test_random_flip(results):
    for source, result, summary in results(images.random_flip):
        np.testing.assert_array_equal(
            result, np.fliplr(source) if summary["flipped"] else source
        )


def test_random_rotation(results):
    for source, result, summary in results(images.random_rotation):
        # A pixel center within floating-point error of a pixel boundary may round to either neighbor.
        assert (result != slow.rotate(source, summary["angle"])).any(
            axis=2
        ).mean() < 1e-3
        n_filled = (
            slow.rotate(np.ones_like(source), summary["angle"])[..., 0] == 0
        ).sum()
        assert summary["n_filled"] == pytest.approx(n_filled, rel=1e-3)


def test_color_jitter(results):
    for source, result, summary in results(images.color_jitter):
        np.testing.assert_allclose(
            result, slow.color_jitter(source, summary), atol=ROUNDING_TOLERANCE
        )


def test_full_pipelines_match_reference_on_edge_case_images(spark, tables):
    images_df = images.filter_valid_images(read_table(spark, tables, "rgb_images"))
    for row in images.eval_tensors(images_df).collect():
        expected = slow.eval_transform(IMAGES[row.photo_id])
        np.testing.assert_allclose(row.tensor, expected.ravel(), atol=0.01)
    for row in images.augmented_tensors(images_df).collect():
        expected = slow.augment_transform(IMAGES[row.photo_id], row)
        assert (np.abs(row.tensor - expected.ravel()) > 0.03).mean() < 1e-3


def test_multi_epoch_pass_matches_per_epoch_passes(spark, tables):
    images_df = images.filter_valid_images(read_table(spark, tables, "rgb_images"))
    pixel_spec = images.Output(
        "corner array<float>", lambda tensor, row: {"corner": tensor[:, 40, 50]}
    )
    pixel_reducer = images.Reducer(
        "corner", "array<float>", lambda tensors: tensors[:, :, 40, 50]
    )
    flagged_df = images_df.selectExpr("*", "photo_id % 3 > 0 AS is_augmented")
    epoch_dfs = {
        epoch: images.augmented_tensors(
            images_df, images.Draws(epoch=epoch), pixel_spec
        )
        for epoch in (2, 3)
    }
    epoch_dfs = {epoch: df.where("photo_id % 3 > 0") for epoch, df in epoch_dfs.items()}
    epoch_dfs[0] = images.eval_tensors(images_df, pixel_spec)
    expected = [
        (row.photo_id, epoch, row.corner)
        for epoch, df in epoch_dfs.items()
        for row in df.collect()
    ]
    assert_same_rows(
        images.reduce_views(
            flagged_df, images.Draws(), range(2, 4), pixel_reducer
        ).collect(),
        expected,
    )


def test_python_worker_input_is_bounded_by_crop_size(spark):
    image = make_noise_image(4_000, 3_000)
    images_df = spark.createDataFrame(
        [(0, 4_000, 3_000, image.tobytes()), (1, 1, 1, bytes(3))],
        schemas.RGB_IMAGES_SCHEMA,
    )
    size_spec = images.Output(
        "n_bytes long", lambda tensor, row: {"n_bytes": len(row["pixels"])}
    )
    for transform in (images.eval_tensors, images.augmented_tensors):
        assert [
            row.n_bytes for row in transform(images_df, output=size_spec).collect()
        ] == [3 * 224 * 224, 3]
    flatten_reducer = images.Reducer(
        "tensor", "array<float>", lambda tensors: tensors.reshape(len(tensors), -1)
    )
    actual = collect_by_key(
        images.reduce_images(images_df, flatten_reducer), "photo_id"
    )[0].tensor
    np.testing.assert_allclose(actual, slow.eval_transform(image).ravel(), atol=0.01)


def sample_augmentation_params(spark, sampler, width=400, height=360, n_partitions=1):
    ids_df = spark.range(6000, numPartitions=n_partitions)
    sizes_df = ids_df.selectExpr(
        "id AS photo_id", f"{width}L AS width", f"{height}L AS height"
    )
    return images.with_augmentation(sizes_df, sampler).orderBy("photo_id").toPandas()


def test_augmentation_params_are_uniform_and_independent(spark):
    params = sample_augmentation_params(spark, images.Draws())
    scaled = (
        params[list(images.JITTER_FACTORS)]
        .sub(0.8)
        .div(0.4)
        .assign(angle=(params.angle + 15) / 30)
    )
    for name in scaled:
        assert 0 <= scaled[name].min() and scaled[name].max() < 1
        assert (
            np.abs(np.sort(scaled[name]) - np.linspace(0, 1, len(scaled))).max() < 0.025
        )
    variables = scaled.assign(
        flipped=params.flipped,
        area=params.crop_width * params.crop_height,
        photo_id=params.photo_id,
    )
    assert np.abs(variables.corr() - np.eye(variables.shape[1])).max(axis=None) < 0.05
    assert params.flipped.mean() == pytest.approx(0.5, abs=0.025)
    expected_counts = {
        "".join(order): pytest.approx(1000, abs=100)
        for order in itertools.permutations("bcs")
    }
    assert dict(Counter(params.step_order)) == expected_counts


def test_crop_boxes_have_valid_area_aspect_ratio_and_offset(spark):
    boxes = sample_augmentation_params(spark, images.Draws()).query("not is_central")
    assert len(boxes) > 5900
    assert (boxes.crop_width * boxes.crop_height / (400 * 360)).between(0.745, 1).all()
    assert (boxes.crop_width / boxes.crop_height).between(0.745, 1.34).all()
    for offset, max_offset in (
        (boxes.crop_left, 400 - boxes.crop_width),
        (boxes.crop_top, 360 - boxes.crop_height),
    ):
        assert offset.between(0, max_offset).all()
        assert ((offset + 0.5) / (max_offset + 1)).mean() == pytest.approx(
            0.5, abs=0.02
        )


@pytest.mark.parametrize(
    ("size", "box"), [((300, 44), (120, 0, 59, 44)), ((44, 300), (0, 120, 44, 59))]
)
def test_extreme_aspect_ratios_fall_back_to_center_crop(spark, size, box):
    params = sample_augmentation_params(spark, images.Draws(), *size)
    assert params.is_central.all() and (params[list(images.BOX_COLUMNS)] == box).all(
        axis=None
    )


def test_augmentation_params_depend_only_on_seed_epoch_and_key(spark):
    params = sample_augmentation_params(spark, images.Draws())
    assert params.equals(
        sample_augmentation_params(
            spark, images.Draws(epoch="width div width"), n_partitions=5
        )
    )
    for sampler in (images.Draws(seed=43), images.Draws(epoch=2)):
        assert (
            abs(params.angle.corr(sample_augmentation_params(spark, sampler).angle))
            < 0.05
        )
