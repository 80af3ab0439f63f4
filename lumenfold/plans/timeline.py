"""Queries on photo capture dates and times."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import timeline, trips
from lumenfold.plans.shared_sql import PHOTOS_SQL
from lumenfold.sources.tables import read_table


def name_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the photos whose file name contains a date, with the parsed date and year."""
    dated_df = timeline.filter_dated(read_table(spark, sf_dir, "photo_catalog"))
    return dated_df.select(
        "path", "file_name", "date_token", "date_from_name", "photo_year"
    )


NAME_DATES_SQL = f"""
SELECT path, file_name, date_token, date_from_name, year(date_from_name) AS photo_year
FROM {PHOTOS_SQL} WHERE date_from_name IS NOT NULL
"""


def photos_per_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count photos with known dimensions per year, based on the file-name date."""
    return timeline.photos_per_year(read_table(spark, sf_dir, "photo_catalog"))


PHOTOS_PER_YEAR_SQL = f"""
SELECT year(date_from_name) AS photo_year, count(*) AS n
FROM {PHOTOS_SQL} WHERE resolution IS NOT NULL AND date_from_name IS NOT NULL GROUP BY ALL
"""


def capture_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each photo's wall-clock capture time and its source EXIF column."""
    capture_times_df = timeline.with_capture_time(
        read_table(spark, sf_dir, "photo_catalog")
    )
    return capture_times_df.select("path", "modified_at", "captured_at", "time_source")


CAPTURE_TIME_SQL = f"""
SELECT path, modified_at, captured_at,
       CASE WHEN original_time IS NOT NULL THEN 'datetime_original'
            WHEN captured_at IS NOT NULL THEN 'datetime' END AS time_source
FROM {PHOTOS_SQL}
"""


def capture_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the hours of the day by number of photos taken."""
    return timeline.capture_hours(read_table(spark, sf_dir, "photo_catalog"))


CAPTURE_HOURS_SQL = f"""
SELECT hour(captured_at) AS capture_hour, count(*) AS n, n / sum(n) OVER () AS photo_share,
       rank() OVER (ORDER BY n DESC) AS ranking
FROM {PHOTOS_SQL} WHERE captured_at IS NOT NULL GROUP BY capture_hour
"""


def capture_seasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count photos per capture month, with totals per season."""
    return timeline.capture_seasons(read_table(spark, sf_dir, "photo_catalog"))


CAPTURE_SEASONS_SQL = f"""
SELECT *, (sum(n) OVER (PARTITION BY season))::BIGINT AS season_n
FROM (
    SELECT month(captured_at) AS capture_month,
           ['DJF', 'MAM', 'JJA', 'SON', 'DJF'][month(captured_at) // 3 + 1] AS season, count(*) AS n
    FROM {PHOTOS_SQL} WHERE captured_at IS NOT NULL GROUP BY ALL)
"""


def seasons_by_hemisphere(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count photos per hemisphere and local season."""
    return timeline.seasons_by_hemisphere(read_table(spark, sf_dir, "photo_catalog"))


SEASONS_BY_HEMISPHERE_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY hemisphere) AS hemisphere_share
FROM (
    SELECT if(latitude < 0, 'south', 'north') AS hemisphere,
           if(latitude < 0, ['summer', 'autumn', 'winter', 'spring', 'summer'],
              ['winter', 'spring', 'summer', 'autumn', 'winter'])[month(captured_at) // 3 + 1] AS local_season,
           count(*) AS n
    FROM {PHOTOS_SQL} WHERE on_earth AND captured_at IS NOT NULL GROUP BY ALL)
"""


def date_source_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare file-name dates with EXIF capture dates, and count the outcomes per camera make."""
    return timeline.date_source_agreement(read_table(spark, sf_dir, "photo_catalog"))


DATE_SOURCE_AGREEMENT_SQL = f"""
SELECT maker,
       CASE WHEN date_from_name IS NULL THEN if(captured_at IS NULL, 'neither', 'exif_only')
            WHEN captured_at IS NULL THEN 'name_only'
            ELSE ['name_earlier', 'same_day', 'name_later'][sign(date_from_name - captured_at::DATE) + 2]
       END AS agreement,
       count(*) AS n
FROM {PHOTOS_SQL} GROUP BY ALL
"""


def photo_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each folder's photos into trips, and return each trip's time range, start location and distance."""
    return trips.photo_trips(read_table(spark, sf_dir, "photo_catalog"))


PHOTO_TRIPS_SQL = f"""
WITH latest AS (
    SELECT *, regexp_replace(path, '/?[^/]*$', '') AS folder FROM {PHOTOS_SQL}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1),
paused AS (
    SELECT *, epoch(captured_at) - lag(epoch(captured_at)) OVER (PARTITION BY folder ORDER BY captured_at, path) AS gap
    FROM latest WHERE captured_at IS NOT NULL),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 86400) OVER (PARTITION BY folder ORDER BY captured_at, path) AS trip_no
    FROM paused),
legs AS (
    SELECT *, lag(latitude, 1, latitude) OVER route AS from_lat, lag(longitude, 1, longitude) OVER route AS from_lon
    FROM numbered WHERE on_earth WINDOW route AS (PARTITION BY folder, trip_no ORDER BY captured_at, path)),
routes AS (
    SELECT folder, trip_no, first(latitude ORDER BY captured_at, path) AS start_latitude,
           first(longitude ORDER BY captured_at, path) AS start_longitude,
           sum(2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - from_lat) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(from_lat)) * sin(radians(longitude - from_lon) / 2) ^ 2
           )))) AS route_km
    FROM legs GROUP BY ALL),
trips AS (
    SELECT folder, trip_no, count(*) AS n_photos, min(captured_at) AS first_capture, max(captured_at) AS last_capture,
           count(*) FILTER (on_earth) AS n_located
    FROM numbered GROUP BY ALL)
SELECT * FROM trips LEFT JOIN routes USING (folder, trip_no)
"""
