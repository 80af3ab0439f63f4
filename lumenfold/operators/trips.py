"""Sessionization of each folder's photos into trips, split on gaps in capture time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, when

from lumenfold.functions.dates import resolve_capture_time
from lumenfold.functions.paths import folder_name
from lumenfold.functions.positions import great_circle_km, has_valid_coordinates
from lumenfold.functions.sql import exprs
from lumenfold.operators.extraction import get_latest_versions
from lumenfold.operators.ranking import PRECEDING_ROWS_FRAME


def photo_trips(catalog: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Return one row per trip with its photo counts, first and last capture time, start location and route length.

    Rows are deduplicated to the latest version per path, then dropped if they have no capture time. Each folder's
    photos are ordered by time and path, and a gap of more than ``gap_hours`` in wall-clock time starts a new trip.
    ``route_km`` is measured along the trip's geotagged photos; it and the start location are null if there are none.

    To avoid sorting a whole folder in one task, photos are pre-aggregated into segments too short to contain a trip
    boundary, so the folder-level window processes only one row per segment.
    """
    if gap_hours < 1:
        raise ValueError("the gap between trips must be at least an hour")
    position = when(has_valid_coordinates(), struct("latitude", "longitude"))
    versions = catalog.select(
        "path",
        "modified_at",
        resolve_capture_time().alias("captured_at"),
        position.alias("position"),
    )
    photos = (
        get_latest_versions(versions)
        .filter("captured_at IS NOT NULL")
        .withColumn("folder", folder_name())
    )

    folder_window = "PARTITION BY folder ORDER BY period, slice"
    time_gap = f"first_capture - lag(last_capture) OVER ({folder_window})"
    segments = _aggregate_trip_segments(photos, gap_hours).selectExpr(
        "*",
        f"int(coalesce({time_gap} > INTERVAL {gap_hours} HOURS, true)) AS starts_trip",
    )
    sessionized = segments.selectExpr(
        "*", f"sum(starts_trip) OVER ({folder_window}) AS trip_no"
    )
    prev_position = f"last(finish, true) OVER (PARTITION BY folder, trip_no ORDER BY period, slice {PRECEDING_ROWS_FRAME})"
    agg_exprs = exprs(
        "sum(n_photos) AS n_photos",
        "min(first_capture) AS first_capture",
        "max(last_capture) AS last_capture",
        "sum(n_located) AS n_located",
        "max(start.latitude) FILTER (WHERE came_from IS NULL) AS start_latitude",
        "max(start.longitude) FILTER (WHERE came_from IS NULL) AS start_longitude",
        f"sum(route_km + coalesce({great_circle_km('came_from', 'start')}, 0)) AS route_km",
    )
    return (
        sessionized.selectExpr("*", f"{prev_position} AS came_from")
        .groupBy("folder", "trip_no")
        .agg(*agg_exprs)
    )


def _aggregate_trip_segments(photos: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate photos by folder, time bucket (``period``) and range partition (``slice``, to split skewed buckets)."""
    time_bucket = f"(captured_at - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {gap_hours} HOURS AS period"
    partitioned = photos.repartitionByRange("folder", "captured_at", "path")
    partitioned = partitioned.selectExpr(
        "*", "spark_partition_id() AS slice", time_bucket
    )
    segment_window = "PARTITION BY folder, period, slice ORDER BY captured_at, path"
    with_prev_position = partitioned.selectExpr(
        "*",
        f"last(position, true) OVER ({segment_window} {PRECEDING_ROWS_FRAME}) AS came_from",
        f"row_number() OVER ({segment_window}) AS place",
    )
    agg_exprs = exprs(
        "count(*) AS n_photos",
        "min(captured_at) AS first_capture",
        "max(captured_at) AS last_capture",
        "count(position) AS n_located",
        "min_by(position, place) FILTER (WHERE position IS NOT NULL) AS start",
        "max_by(position, place) FILTER (WHERE position IS NOT NULL) AS finish",
        f"sum(coalesce({great_circle_km('came_from', 'position')}, 0)) FILTER (WHERE position IS NOT NULL) AS route_km",
    )
    return with_prev_position.groupBy("folder", "period", "slice").agg(*agg_exprs)
