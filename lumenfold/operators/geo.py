"""Geospatial aggregations over the photo catalog: GPS coverage, hotspots and map data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from lumenfold.functions.dates import resolve_capture_time
from lumenfold.functions.draws import seeded_hash, uniform
from lumenfold.functions.positions import (
    grid_cell,
    has_finite_coordinates,
    has_valid_coordinates,
    tile_x,
    tile_y,
)
from lumenfold.functions.sql import exprs
from lumenfold.operators.cameras import with_camera_names
from lumenfold.operators.ranking import top_k, top_k_per_group

CELL_COLUMNS = ["cell_lat", "cell_lon"]
LOTS_PER_CELL = 256


def filter_geotagged(catalog: DataFrame) -> DataFrame:
    """Keep photos with a finite latitude and longitude, without validating their range."""
    return catalog.filter(has_finite_coordinates())


def gps_coverage(catalog: DataFrame) -> DataFrame:
    """Return one row with total and geotagged photo counts, the geotagged share, and the mean position (map centre)."""
    return catalog.withColumn("located", has_finite_coordinates()).selectExpr(
        "count(*) AS total_images",
        "count_if(located) AS located_images",
        "try_divide(count_if(located), count(*)) AS located_share",
        "avg(latitude) FILTER (WHERE located) AS center_latitude",
        "avg(longitude) FILTER (WHERE located) AS center_longitude",
    )


def geo_center(catalog: DataFrame) -> DataFrame:
    """Return one row with the arithmetic (not spherical) mean position of the geotagged photos."""
    return gps_coverage(filter_geotagged(catalog)).select(
        "center_latitude", "center_longitude"
    )


def map_points(catalog: DataFrame) -> DataFrame:
    """Return each geotagged photo with its signed and unsigned coordinates, coverage counts and both map centres."""
    flagged_df = catalog.withColumns(
        {
            "located": has_finite_coordinates(),
            "unsigned_latitude": F.abs("latitude"),
            "unsigned_longitude": F.abs("longitude"),
        }
    )
    summary_df = flagged_df.selectExpr(
        """struct(count(*) AS total_images,
                  count_if(located) AS located_images,
                  avg(latitude) FILTER (WHERE located) AS center_latitude,
                  avg(longitude) FILTER (WHERE located) AS center_longitude,
                  avg(unsigned_latitude) FILTER (WHERE located) AS unsigned_center_latitude,
                  avg(unsigned_longitude) FILTER (WHERE located) AS unsigned_center_longitude)"""
    )
    points_df = flagged_df.filter("located").withColumn("overview", summary_df.scalar())
    return points_df.selectExpr(
        "path",
        "width",
        "height",
        "latitude",
        "longitude",
        "unsigned_latitude",
        "unsigned_longitude",
        "overview.*",
    )


def with_cells(catalog: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Keep photos with valid coordinates and add their grid cell as ``cell_lat`` and ``cell_lon``."""
    return catalog.filter(has_valid_coordinates()).withColumns(
        {
            "cell_lat": grid_cell("latitude", cell_degrees),
            "cell_lon": grid_cell("longitude", cell_degrees),
        }
    )


def cell_counts(
    catalog: DataFrame, cell_degrees: float = 1.0, *extra_aggs: str
) -> DataFrame:
    """Compute the photo count and mean position per grid cell. Works in batch and streaming mode."""
    agg_exprs = (
        "count(*) AS n",
        "avg(latitude) AS mean_latitude",
        "avg(longitude) AS mean_longitude",
        *extra_aggs,
    )
    return (
        with_cells(catalog, cell_degrees).groupBy(*CELL_COLUMNS).agg(*exprs(*agg_exprs))
    )


def geo_hotspots(
    catalog: DataFrame, k: int = 20, cell_degrees: float = 1.0
) -> DataFrame:
    """Return the top ``k`` grid cells by photo count, breaking ties by lowest latitude, then longitude."""
    top_cells_df = top_k(
        cell_counts(catalog, cell_degrees), k, largest=["n"], smallest=CELL_COLUMNS
    )
    return top_cells_df.selectExpr(
        *CELL_COLUMNS, "ranking", "n", "mean_latitude", "mean_longitude"
    )


def hotspot_profile(catalog: DataFrame, k: int = 20) -> DataFrame:
    """Return the most common maker, peak hour and capture time range of each of the top ``k`` one-degree cells."""
    photos_df = (
        with_camera_names(with_cells(catalog), unknown=None)
        .join(
            broadcast(geo_hotspots(catalog, k).select(*CELL_COLUMNS)),
            CELL_COLUMNS,
            "left_semi",
        )
        .select(
            *CELL_COLUMNS,
            "maker",
            resolve_capture_time().alias("captured_at"),
            expr("bigint(hour(captured_at)) AS hour"),
        )
    )
    counts_df = photos_df.groupingSets(
        [[*CELL_COLUMNS, "maker"], [*CELL_COLUMNS, "hour"]],
        *CELL_COLUMNS,
        "maker",
        "hour",
    ).agg(
        *exprs(
            "grouping(maker) = 1 AS by_hour",
            "count(*) AS n",
            "min(captured_at) AS first",
            "max(captured_at) AS last",
        )
    )
    return counts_df.groupBy(*CELL_COLUMNS).agg(
        *exprs(
            "sum(n) FILTER (WHERE by_hour) AS n",
            "min_by(maker, struct(-n, maker)) FILTER (WHERE maker IS NOT NULL) AS top_maker",
            "min_by(hour, struct(-n, hour)) FILTER (WHERE hour IS NOT NULL) AS peak_hour",
            "min(first) AS first_capture",
            "max(last) AS last_capture",
        )
    )


def map_tile_counts(catalog: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Return one marker per Web Mercator tile and zoom level, rolling up lower levels from the ``max_zoom`` tiles."""
    base_tiles_df = (
        catalog.filter(has_valid_coordinates())
        .groupBy(
            tile_x("longitude", max_zoom).alias("x"),
            tile_y("latitude", max_zoom).alias("y"),
        )
        .agg(
            *exprs(
                "count(*) AS n",
                "sum(latitude) AS latitudes",
                "sum(longitude) AS longitudes",
            )
        )
    )
    tile_keys = exprs(
        "zoom",
        *(
            f"shiftright({axis}, int({max_zoom} - zoom)) AS tile_{axis}"
            for axis in "xy"
        ),
    )
    agg_exprs = exprs(
        "sum(n) AS n",
        "sum(latitudes) / sum(n) AS mean_latitude",
        "sum(longitudes) / sum(n) AS mean_longitude",
    )
    return (
        base_tiles_df.selectExpr("*", f"explode(sequence(0L, {max_zoom})) AS zoom")
        .groupBy(*tile_keys)
        .agg(*agg_exprs)
    )


def approx_cameras_per_cell(catalog: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Return the photo count and HyperLogLog estimates of distinct files and camera models per one-degree cell."""
    sketches_df = (
        with_camera_names(with_cells(catalog), unknown=None)
        .groupBy(*CELL_COLUMNS)
        .agg(
            *exprs(
                "count(*) AS n",
                f"hll_sketch_agg(xxhash64(path), {precision_bits}) AS files",
                f"hll_sketch_agg(model, {precision_bits}) AS models",
            )
        )
    )
    # Union each sketch with itself: a merged sketch is estimated from its registers only, so row order has no effect.
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS n_{name}"
        for name in ("files", "models")
    )
    return sketches_df.selectExpr(*CELL_COLUMNS, "n", *estimate_exprs)


def sample_map_points(
    catalog: DataFrame, per_cell: int = 10, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``per_cell`` markers per one-degree cell, weighted to represent the whole cell.

    Each cell's rows are hashed into buckets (``lot``). Sample slots are first allocated to buckets using only their
    row counts, then rows are sampled within those buckets. A dense cell therefore shuffles only a few buckets' rows.
    """
    row_key = ["path", "modified_at", "latitude", "longitude"]
    bucket_key = [*CELL_COLUMNS, "lot"]
    bucketed_df = with_cells(catalog).withColumn(
        "lot", expr(f"pmod({seeded_hash(seed, 'lot', *row_key)}, {LOTS_PER_CELL})")
    )
    counts_df = bucketed_df.groupBy(*bucket_key).agg(expr("count(*) AS copies"))
    counts_df = counts_df.selectExpr(
        "*", f"sum(copies) OVER (PARTITION BY {', '.join(CELL_COLUMNS)}) AS cell_photos"
    )
    slots_df = _draw(counts_df, per_cell, CELL_COLUMNS, ["lot"], seed).groupBy(
        *bucket_key, "cell_photos"
    )
    slots_df = slots_df.agg(expr("sort_array(collect_list(ranking)) AS turns"))
    # The broadcast is bounded: there are at most 181 x 361 cells, each with at most per_cell sampled buckets.
    candidates = bucketed_df.join(broadcast(slots_df), bucket_key).groupBy(
        *bucket_key, *row_key, "cell_photos", "turns"
    )
    sampled_df = _draw(
        candidates.agg(expr("count(*) AS copies")), per_cell, bucket_key, row_key, seed
    )
    return sampled_df.filter("ranking <= size(turns)").selectExpr(
        *CELL_COLUMNS,
        "element_at(turns, int(ranking)) AS sample_no",
        "cell_photos",
        f"cell_photos / least(cell_photos, {per_cell}) AS marker_weight",
        "path",
        "latitude",
        "longitude",
    )


def _draw(
    counts_df: DataFrame, k: int, groups: list[str], row_key: list[str], seed: int
) -> DataFrame:
    """Sample ``k`` items per group without replacement and add ``ranking``. Each row represents ``copies`` items.

    Each item gets an exponentially distributed arrival time, and the earliest ``k`` are selected. Copies have no
    distinct key to hash, so their order statistics are generated directly: with ``c`` copies remaining, the next
    interarrival time is exponential with rate ``c``.
    """
    interval_sql = f"-log1p(-{uniform(seed, 'marker', *groups, *row_key, 'arrived')}) / (copies - arrived)"
    exploded_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, least(copies, {k}) - 1)) AS copy"
    )
    arrivals_df = exploded_df.selectExpr(
        "*",
        f"aggregate(sequence(0, copy), 0D, (time, arrived) -> time + {interval_sql}) AS arrival",
    )
    return top_k_per_group(arrivals_df, k, groups, ", ".join(["arrival", *row_key]))
