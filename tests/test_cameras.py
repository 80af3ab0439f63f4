"""Tests for the camera queries that have no reference SQL."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from lumenfold.operators.cameras import device_profile
from lumenfold.plans.cameras import approx_quality_quantiles
from lumenfold.sources.tables import read_table
from tests.support.rows import assert_same_rows, read_table_rows


def normalize_camera_name(name):
    return (name or "").strip(" ").upper() or "UNKNOWN"


@pytest.mark.parametrize("tables", ["large", "odd", "empty"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    metric_values = defaultdict(list)
    for row in read_table_rows(data_dir, "photo_catalog"):
        row["resolution"] = (
            None
            if None in (row["width"], row["height"])
            else row["width"] * row["height"]
        )
        for metric in ("resolution", "iso", "focal_length"):
            if row[metric] is not None and math.isfinite(row[metric]):
                metric_values[normalize_camera_name(row["camera_make"]), metric].append(
                    row[metric]
                )

    rows = approx_quality_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (*key, pct) for key in sorted(metric_values) for pct in (5, 25, 50, 75, 95)
    ]
    for row in rows:
        values = sorted(metric_values[row.maker, row.metric])
        min_rank = bisect.bisect_left(values, row.estimate) + 1
        max_rank = bisect.bisect_right(values, row.estimate)
        rank_tolerance = 0.002 * len(values) + 1
        assert row.n == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= row.pct * row.n / 100
            <= max_rank + rank_tolerance
        )


def test_device_profile_per_model(spark, odd):
    photos = read_table_rows(odd, "photo_catalog")
    counts = Counter(
        (
            normalize_camera_name(row["camera_make"]),
            normalize_camera_name(row["camera_model"]),
        )
        for row in photos
    )
    expected = [
        (*camera, n, n / len(photos), 1 + sum(other > n for other in counts.values()))
        for camera, n in counts.items()
    ]
    assert_same_rows(
        device_profile(
            read_table(spark, odd, "photo_catalog"), per_model=True
        ).collect(),
        expected,
    )
