"""Tests for image header parsing. All test files, including corrupt ones, are synthetic."""

import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenfold.kernels.headers import read_header
from tests.support.image_files import (
    ASCII,
    chunk,
    make_exif_block,
    fractions,
    make_jpeg_header,
    make_noise_image,
    png,
    offset_tag_value,
    make_gps_tags,
    make_jpeg_segment,
    short_tag_value,
    text,
)

MAIN_TAGS = {
    0x010F: text("Mörk "),
    0x0110: text("X1"),
    0x0132: text("2020:01:02 03:04:05"),
}
CAMERA_TAGS = {
    0x8827: short_tag_value(400, 800, 1600),
    0x9003: text("2019:12:31 23:59:59"),
    0x920A: fractions((45, 10)),
}
GPS_TAGS = {
    1: text("S"),
    2: fractions((33, 1), (51, 1), (72, 2)),
    3: text("E"),
    4: fractions((151, 1), (25, 2), (0, 1)),
}
EXPECTED_FIELDS = {
    "camera_make": "Mörk ",
    "camera_model": "X1",
    "datetime": "2020:01:02 03:04:05",
    "datetime_original": "2019:12:31 23:59:59",
    "iso": 400,
    "focal_length": 4.5,
    "latitude_dms": [33, 51, 36],
    "latitude_hemisphere": "S",
    "longitude_dms": [151, 12.5, 0],
    "longitude_hemisphere": "E",
}
EXIF_BLOCK = make_exif_block(MAIN_TAGS, CAMERA_TAGS, GPS_TAGS)


def parse_header_fields(content):
    return {
        name: value
        for name, value in read_header(io.BytesIO(content)).items()
        if value is not None
    }


def test_parses_handcrafted_jpeg_bytes():
    content = bytes.fromhex(
        "ffd8 ffe1 0022 457869660000 4d4d002a00000008 0001 0110 0002 00000003 51370000 00000000"
        "ffc0 000b 08 01e0 0280 01 011100 ffd9"
    )
    assert parse_header_fields(content) == {
        "format": "JPEG",
        "width": 640,
        "height": 480,
        "camera_model": "Q7",
    }


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize("frame_marker", [0xC0, 0xC2])
def test_parses_all_tags_in_either_byte_order(order, frame_marker):
    content = make_jpeg_header(
        40,
        30,
        make_exif_block(MAIN_TAGS, CAMERA_TAGS, GPS_TAGS, order),
        frame_marker=frame_marker,
    )
    assert parse_header_fields(content) == {
        "format": "JPEG",
        "width": 40,
        "height": 30,
        **EXPECTED_FIELDS,
    }


@pytest.mark.parametrize("place", ["before", "after"])
def test_parses_png_exif_before_or_after_image_data(place):
    content = png(make_noise_image(5, 4), **{place: chunk(b"eXIf", EXIF_BLOCK)})
    assert parse_header_fields(content) == {
        "format": "PNG",
        "width": 5,
        "height": 4,
        **EXPECTED_FIELDS,
    }


@pytest.mark.parametrize(
    "before",
    [
        pytest.param(
            make_jpeg_segment(0xE1, b"xmp\0<Model>editor</Model>"),
            id="other APP1 first",
        ),
        pytest.param(make_jpeg_segment(0xE2, make_jpeg_header(1, 1)), id="thumbnail"),
        pytest.param(make_jpeg_segment(0xC4, bytes(20)), id="Huffman table first"),
        pytest.param(b"\xff\xff\xff", id="fill bytes"),
        pytest.param(make_jpeg_segment(0xE0, b"") + b"stray", id="stray bytes"),
        pytest.param(make_jpeg_segment(0xE9, bytes(60_000)) * 4, id="long header"),
    ],
)
def test_skips_unrelated_jpeg_segments(before):
    assert parse_header_fields(make_jpeg_header(40, 30, EXIF_BLOCK, before)) == {
        "format": "JPEG",
        "width": 40,
        "height": 30,
        **EXPECTED_FIELDS,
    }


@pytest.mark.parametrize(
    ("main", "camera", "gps", "lost"),
    [
        ({0x0110: offset_tag_value(60_000, ASCII, 9)}, {}, {}, {"camera_model"}),
        (
            {0x8769: offset_tag_value(60_000)},
            {},
            {},
            {"iso", "datetime_original", "focal_length"},
        ),
        ({}, {0x920A: fractions((45, 0))}, {}, {"focal_length"}),
        ({}, {0x8827: short_tag_value()}, {}, {"iso"}),
        ({}, {}, {2: fractions((1, 1), (1, 0), (1, 1))}, {"latitude_dms"}),
        ({}, {}, {4: fractions((1, 1), (1, 1))}, {"longitude_dms"}),
    ],
)
def test_malformed_tag_does_not_affect_other_tags(main, camera, gps, lost):
    header = parse_header_fields(
        make_jpeg_header(
            40,
            30,
            make_exif_block(MAIN_TAGS | main, CAMERA_TAGS | camera, GPS_TAGS | gps),
        )
    )
    assert header.pop("error")
    assert header == {
        "format": "JPEG",
        "width": 40,
        "height": 30,
        **{k: v for k, v in EXPECTED_FIELDS.items() if k not in lost},
    }


def test_gps_position_requires_both_coordinates():
    gps_tags = {tag: value for tag, value in make_gps_tags(5, 6).items() if tag != 4}
    assert parse_header_fields(
        make_jpeg_header(1, 0, make_exif_block(gps=gps_tags))
    ) == {"format": "JPEG", "width": 1, "height": 0}


def test_parsing_terminates_on_self_referencing_ifd():
    exif_block = make_exif_block(
        {0x0110: text(""), 0x8769: offset_tag_value(8), 0x8825: offset_tag_value(8)}
    )
    assert parse_header_fields(make_jpeg_header(4, 3, exif_block))["camera_model"] == ""


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"GIF89a" + bytes(20),
        make_jpeg_header(4, 3, EXIF_BLOCK)[:60],
        png(make_noise_image(2, 2))[:20],
    ],
)
def test_returns_only_error_when_dimensions_are_missing(content):
    assert set(parse_header_fields(content)) == {"error"}


@settings(max_examples=1000, deadline=None, database=None)
@given(
    content=st.sampled_from(
        [
            make_jpeg_header(40, 30, EXIF_BLOCK),
            png(make_noise_image(2, 2), after=chunk(b"eXIf", EXIF_BLOCK)),
        ]
    ),
    mutations=st.dictionaries(st.integers(0, 320), st.integers(0, 255), max_size=8),
    length=st.integers(0, 500),
)
def test_corrupt_input_never_raises(content, mutations, length):
    header = parse_header_fields(
        bytes(mutations.get(index, byte) for index, byte in enumerate(content))[:length]
    )
    assert {"format", "width", "height"} <= set(header) or set(header) == {"error"}
