"""Test trip sessionization against hand-computed examples. All photo records are synthetic."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr, format_string

from lumenfold.operators.trips import photo_trips
from lumenfold.sources.catalog import from_records
from tests.support.rows import assert_same_rows

KM_PER_DEGREE = 6371 * math.pi / 180
# Daylight saving time starts the following night in the Spark session time zone, skipping an hour.
START_TIME = datetime(2025, 3, 8, 12)


def make_photo_record(path, offset_seconds, latitude=None, longitude=None, version=1):
    taken_at = (
        None
        if offset_seconds is None
        else f"{START_TIME + timedelta(seconds=offset_seconds):%Y:%m:%d %H:%M:%S}"
    )
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {
        "path": path,
        "datetime": taken_at,
        "modified_at": datetime(2025, 1, version),
        **coordinates,
    }


def test_session_gaps_deduplication_and_route_distance(spark):
    day = 86_400
    records = [
        make_photo_record("a/1.jpg", 0, 91.0, 0.0),
        make_photo_record("a/3.jpg", day, 0.0, -179.0),
        make_photo_record("a/2.jpg", day, 0.0, 180.0),
        make_photo_record("a/4.jpg", day + 1, math.nan, 0.0),
        *[make_photo_record("a/5.jpg", 2 * day, 90.0, 0.0)] * 2,
        make_photo_record("a/6.jpg", 3 * day + 1, 0.0, 0.0),
        make_photo_record("a/7.jpg", 2 * day + 100, 5.0, 5.0),
        make_photo_record("a/7.jpg", None, version=2),
        make_photo_record("8.jpg", 5),
    ]
    times = [
        START_TIME + timedelta(seconds=seconds)
        for seconds in (0, 2 * day, 3 * day + 1, 5)
    ]
    expected = [
        ("a", 1, 5, times[0], times[1], 3, 0.0, 180.0, 91 * KM_PER_DEGREE),
        ("a", 2, 1, times[2], times[2], 1, 0.0, 0.0, 0.0),
        ("", 1, 1, times[3], times[3], 0, None, None, None),
    ]
    catalog_df = from_records(spark, records)
    assert_same_rows(photo_trips(catalog_df).collect(), expected)
    assert [photo_trips(catalog_df, gap_hours).count() for gap_hours in (1, 25)] == [
        5,
        2,
    ]


def test_route_is_continuous_when_folder_spans_partitions(spark):
    overrides = {
        "path": format_string("a/%05d.jpg", "id"),
        "longitude": expr("if(id % 3 = 0, NULL, id / 200)"),
    }
    same_time_df = from_records(spark, [make_photo_record("", 0, 0.0)]).selectExpr(
        "*", "explode(sequence(0, 20000)) AS id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        (trip,) = photo_trips(same_time_df.withColumns(overrides)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (trip.n_photos, trip.n_located, trip.start_longitude) == (
        20_001,
        13_334,
        0.005,
    )
    assert trip.route_km == pytest.approx(99.995 * KM_PER_DEGREE)
