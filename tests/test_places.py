"""Test hotspot regions, k-means centers, approximate distinct counts and sampling against brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lumenfold.operators import centers, geo, regions
from lumenfold.plans import places as plans
from lumenfold.sources.catalog import from_records
from lumenfold.sources.tables import read_table
from tests.support.rows import (
    assert_same_rows,
    get_query_plan,
    count_shuffled_rows,
    read_table_rows,
)


def make_points_df(spark, points):
    return spark.createDataFrame(points, "latitude double, longitude double")


def group_photos_by_cell(data_dir):
    cells = defaultdict(list)
    for row in read_table_rows(data_dir, "photo_catalog"):
        latitude = row["latitude"]
        longitude = row["longitude"]
        if (
            latitude is not None
            and longitude is not None
            and abs(latitude) <= 90
            and abs(longitude) <= 180
        ):
            cells[math.floor(latitude), math.floor(longitude)].append(row)
    return cells


def reference_regions(counts):
    unvisited = set(counts)
    while unvisited:
        region = [unvisited.pop()]
        for row, column in region:
            neighbors = {
                (row + dy, (column + dx + 720) % 1440 - 720)
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            }
            region += neighbors & unvisited
            unvisited -= neighbors
        yield *min(region), len(region), sum(map(counts.get, region)), max(
            map(counts.get, region)
        )


def reference_kmeans_centers(cells, k=20, max_iterations=20):
    points_by_cell = {
        cell: np.array([(row["latitude"], row["longitude"]) for row in rows])
        for cell, rows in cells.items()
    }
    means = [
        points_by_cell[cell].mean(axis=0)
        for cell in sorted(cells, key=lambda cell: (-len(cells[cell]), cell))[:k]
    ]
    points = np.concatenate(list(points_by_cell.values()))
    for _ in range(max_iterations):
        assignments = np.argmin(
            [((points - mean) ** 2).sum(axis=1) for mean in means], axis=0
        )
        means = [
            points[assignments == i].mean(axis=0) if i in assignments else mean
            for i, mean in enumerate(means)
        ]
    return [
        (index + 1, *mean.tolist(), int((assignments == index).sum()))
        for index, mean in enumerate(means)
    ]


def test_regions_connect_across_tiles_diagonals_and_antimeridian(spark):
    rng = random.Random(2)
    cells = {(200 + column % 2, column) for column in range(-720, 720)}
    cells |= {(step, 300 - step) for step in range(-360, 190)}
    cells |= {
        (119, 359),
        (120, 360),
        (-121, -360),
        (-120, -361),
        (360, 719),
        (359, -720),
        (-360, 0),
    }
    offsets = range(-15, 15)
    for (row, column), dy, dx in itertools.product(
        [(0, 0), (-240, -720), (30, -480)], offsets, offsets
    ):
        if rng.random() < 0.35:
            cells.add((row + dy, (column + dx + 720) % 1440 - 720))
    counts = {cell: rng.randint(2, 4) for cell in sorted(cells)}
    points = [
        (row / 4, column / 4) for (row, column), n in counts.items() for _ in range(n)
    ] + [(49.75, 0.0)]
    regions_df = regions.hotspot_regions(make_points_df(spark, points), min_photos=2)
    assert_same_rows(regions_df.collect(), reference_regions(counts))


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_centers_match_reference_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        plans.hotspot_centers(spark, data_dir).collect(),
        reference_kmeans_centers(group_photos_by_cell(data_dir)),
    )


def test_kmeans_stops_at_max_iterations(spark, medium):
    centers_df = centers.hotspot_centers(
        read_table(spark, medium, "photo_catalog"), k=5, max_iterations=1
    )
    assert_same_rows(
        centers_df.collect(),
        reference_kmeans_centers(group_photos_by_cell(medium), k=5, max_iterations=1),
    )


def test_equidistant_point_is_assigned_to_lowest_center_id(spark):
    points_df = make_points_df(
        spark, [(0.0, 8.0)] * 3 + [(0.0, 0.0)] * 2 + [(0.0, 4.0)]
    )
    assert_same_rows(
        centers.hotspot_centers(points_df, k=2).collect(),
        [(1, 0.0, 7.0, 4), (2, 0.0, 0.0, 2)],
    )


@pytest.mark.parametrize(
    "query",
    [plans.hotspot_centers, plans.approx_cameras_per_cell, plans.sample_map_points],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()


def test_approx_distinct_counts_on_edge_case_rows(spark, odd):
    cells = group_photos_by_cell(odd)
    rows = plans.approx_cameras_per_cell(spark, odd).collect()
    assert len(rows) == len(cells)
    for row in rows:
        photos = cells[row.cell_lat, row.cell_lon]
        models = {
            (photo["camera_model"] or "").strip(" ").upper() for photo in photos
        } - {""}
        paths = {photo["path"] for photo in photos}
        assert (row.n, row.n_files, row.n_models) == (
            len(photos),
            len(paths),
            len(models),
        )


def test_approx_distinct_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    photos_df = spark.range(1, 2**18, numPartitions=1).selectExpr(
        "string(id) AS path",
        "'maker' AS camera_make",
        "string(id div 2) AS camera_model",
        "log2(id + 0.5) AS latitude",
        "0D AS longitude",
    )
    rows = geo.approx_cameras_per_cell(photos_df).drop("n").collect()
    for row in rows:
        assert row.n_files == pytest.approx(2**row.cell_lat, rel=0.05)
        assert row.n_models == pytest.approx(2**row.cell_lat / 2, rel=0.05, abs=1)
    duplicated_df = photos_df.union(photos_df).repartition(5, "path")
    assert_same_rows(
        geo.approx_cameras_per_cell(duplicated_df).drop("n").collect(), rows
    )


def test_samples_belong_to_their_cell_and_are_independent_of_partitioning(spark, odd):
    cells = group_photos_by_cell(odd)
    samples = plans.sample_map_points(spark, odd).collect()
    assert {sample[:2] for sample in samples} == set(cells)
    for cell, photos in cells.items():
        cell_samples, k = [sample for sample in samples if sample[:2] == cell], min(
            10, len(photos)
        )
        assert sorted(sample[2:5] for sample in cell_samples) == [
            (i + 1, len(photos), len(photos) / k) for i in range(k)
        ]
        population = Counter(
            (photo["path"], photo["latitude"], photo["longitude"]) for photo in photos
        )
        assert Counter(sample[5:] for sample in cell_samples) <= population
    repartitioned_df = read_table(spark, odd, "photo_catalog").repartition(5, "iso")
    assert_same_rows(geo.sample_map_points(repartitioned_df).collect(), samples)


def test_sampling_skewed_cell_shuffles_few_rows(spark):
    coord_exprs = ["0.5D AS latitude", "0.5D AS longitude"]
    skewed_df = spark.range(200_000).selectExpr(
        "string(id) AS path", "timestamp_ntz'2025-01-01' AS modified_at", *coord_exprs
    )
    samples_df = geo.sample_map_points(skewed_df)
    assert len({sample.path for sample in samples_df.collect()}) == 10
    assert 0 < count_shuffled_rows(samples_df) < 20_000


@pytest.mark.parametrize("n_lots", [1, 3, geo.LOTS_PER_CELL])
def test_duplicate_rows_are_sampled_without_bias(spark, monkeypatch, n_lots):
    monkeypatch.setattr(geo, "LOTS_PER_CELL", n_lots)
    paths = ["copied"] * 20 + [f"single {i}" for i in range(20)]
    cells = itertools.product(range(20), range(20))
    records = [
        {"path": path, "latitude": y + 0.5, "longitude": x + 0.5}
        for y, x in cells
        for path in paths
    ]
    samples_df = geo.sample_map_points(from_records(spark, records))
    duplicate_counts = [
        row[-1]
        for row in samples_df.groupBy(*geo.CELL_COLUMNS)
        .agg(expr("count_if(path = 'copied')"))
        .collect()
    ]
    # Mean and variance of the hypergeometric distribution for 10 draws from 20 duplicate and 20 unique rows.
    assert np.mean(duplicate_counts) == pytest.approx(5, abs=0.25)
    assert np.var(duplicate_counts) == pytest.approx(10 * 0.25 * 30 / 39, rel=0.25)


def test_coordinate_filters_are_pushed_down(spark, small):
    plan = get_query_plan(plans.geo_hotspots(spark, small))
    assert "ReadSchema: struct<latitude:double,longitude:double>" in plan
    assert "GreaterThanOrEqual(latitude,-90.0)" in plan
