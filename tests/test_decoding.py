"""Tests for image decoding. All test files, including corrupt ones, are synthetic."""

import struct
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest

from lumenfold import schemas
from lumenfold.operators.inference import attach_images
from lumenfold.plans import pictures as plans
from lumenfold.sources.tables import read_table
from tests.support.image_files import (
    chunk,
    make_solid_jpeg,
    make_noise_image,
    png,
)
from tests.support.rows import collect_by_key, get_query_plan
from tests.support.slow_pictures import row_to_image

JPEG_EOI_MARKER = b"\xff\xd9"

SMALL_HEAP_DECODE_SCRIPT = """
import sys
from lumenfold.operators.decoding import decode_rgb
from lumenfold.session import build_session

files = build_session("local[2]", {"spark.driver.memory": "600m"}).read.format("binaryFile").load(sys.argv[1])
for side in (26000, 14400, 12600):
    try:
        print("gave", decode_rgb(files.where(f"path LIKE '%{side}.sound'")).first().width)
    except Exception as error:
        print("refused", f"{side} x {side} pixels needs more executor memory" in str(error))
print("widths", [row.width for row in decode_rgb(files.where("path LIKE '%damaged'")).collect()])
"""


def upsample_blocks(levels):
    return levels.repeat(8, axis=0).repeat(8, axis=1)


def make_solid_png(width, height, pixel):
    """Return a PNG filled with one RGB or RGBA colour, compressed row by row."""
    compressor = zlib.compressobj(1)
    compressed_rows = (
        b"".join(compressor.compress(b"\0" + pixel * width) for _ in range(height))
        + compressor.flush()
    )
    header = chunk(
        b"IHDR",
        struct.pack(">IIBBBBB", width, height, 8, 2 if len(pixel) == 3 else 6, 0, 0, 0),
    )
    return (
        png(make_noise_image(1, 1))[:8]
        + header
        + chunk(b"IDAT", compressed_rows)
        + chunk(b"IEND", b"")
    )


def test_images_exceeding_heap_raise_if_valid_and_decode_to_null_if_corrupt(tmp_path):
    side = 26_000
    corrupt_jpegs = [
        make_solid_jpeg(side, side, 0.1, restart_interval=500) + JPEG_EOI_MARKER,
        make_solid_jpeg(side, side),
    ]
    for progressive in (False, True):
        truncated = make_solid_jpeg(side, side, 0.1, progressive)
        corrupt_jpegs += [
            truncated,
            truncated + JPEG_EOI_MARKER,
            make_solid_jpeg(side, side, 0.9999, progressive) + JPEG_EOI_MARKER,
        ]
    for index, content in enumerate(corrupt_jpegs):
        (tmp_path / f"{index}.damaged").write_bytes(content)
    (tmp_path / "26000.sound").write_bytes(
        make_solid_jpeg(side, side) + JPEG_EOI_MARKER
    )
    # The RGB output of these two images would fit in the heap, but decoding them needs more memory.
    (tmp_path / "14400.sound").write_bytes(
        make_solid_jpeg(14_400, 14_400) + JPEG_EOI_MARKER
    )
    (tmp_path / "12600.sound").write_bytes(make_solid_png(12_600, 12_600, b"\1\2\3\4"))
    command = [sys.executable, "-c", SMALL_HEAP_DECODE_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.splitlines() == [
        *["refused True"] * 3,
        f"widths {[None] * len(corrupt_jpegs)}",
    ], result.stderr[-2_000:]


def test_each_file_is_decoded_once(spark, small):
    assert (
        get_query_plan(plans.augmented_tensors(spark, small)).count(
            "lumenfold_decode_rgb("
        )
        == 1
    )


@pytest.mark.usefixtures("join_mode")
def test_attach_images_handles_skewed_join_key(spark):
    files_df = spark.createDataFrame(
        [(f"im{n}.jpg", png(make_noise_image(2, 2, seed=n))) for n in range(3)],
        schemas.CLASS_IMAGES_SCHEMA,
    )
    labels_df = spark.range(3000).selectExpr(
        "id AS label_id", "if(id < 4, id, 1) AS photo_id"
    )
    rows = collect_by_key(attach_images(labels_df, files_df), "label_id")
    assert set(rows) == set(range(3000)) - {3}
    assert all(
        row.pixels == make_noise_image(2, 2, seed=row.photo_id).tobytes()
        for row in rows.values()
    )
