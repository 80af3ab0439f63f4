"""Geospatial queries on photo locations."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import centers, geo, regions
from lumenfold.plans.shared_sql import PHOTOS_SQL
from lumenfold.sources.tables import read_table


def geotagged_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coordinates of geotagged photos, for scatter plots and map markers."""
    geotagged_df = geo.filter_geotagged(read_table(spark, sf_dir, "photo_catalog"))
    return geotagged_df.select("path", "file_name", "latitude", "longitude")


GEOTAGGED_POINTS_SQL = (
    f"SELECT path, file_name, latitude, longitude FROM {PHOTOS_SQL} WHERE located"
)


def gps_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of geotagged photos, and their mean coordinates as the map center."""
    return geo.gps_coverage(read_table(spark, sf_dir, "photo_catalog"))


GPS_COVERAGE_SQL = f"""
SELECT count(*) AS total_images, count(*) FILTER (located) AS located_images,
       located_images / nullif(total_images, 0) AS located_share,
       avg(latitude) FILTER (located) AS center_latitude, avg(longitude) FILTER (located) AS center_longitude
FROM {PHOTOS_SQL}
"""


def geo_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 one-degree grid cells by photo count."""
    return geo.geo_hotspots(read_table(spark, sf_dir, "photo_catalog"))


GEO_HOTSPOTS_SQL = f"""
SELECT cell_lat, cell_lon, row_number() OVER (ORDER BY count(*) DESC, cell_lat, cell_lon) AS ranking, count(*) AS n,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM {PHOTOS_SQL} WHERE on_earth GROUP BY cell_lat, cell_lon QUALIFY ranking <= 20
"""


def hotspot_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most common camera make, peak hour and capture time range for each of the top 20 hotspots."""
    return geo.hotspot_profile(read_table(spark, sf_dir, "photo_catalog"))


HOTSPOT_PROFILE_SQL = f"""
SELECT cell_lat, cell_lon, count(*) AS n,
       first(known_maker ORDER BY maker_n DESC, known_maker) AS top_maker,
       first(hour(captured_at) ORDER BY hour_n DESC, hour(captured_at)) AS peak_hour,
       min(captured_at) AS first_capture, max(captured_at) AS last_capture
FROM (
    SELECT *, count(known_maker) OVER (PARTITION BY cell_lat, cell_lon, known_maker) AS maker_n,
           count(captured_at) OVER (PARTITION BY cell_lat, cell_lon, hour(captured_at)) AS hour_n
    FROM {PHOTOS_SQL} WHERE on_earth)
GROUP BY cell_lat, cell_lon ORDER BY n DESC, cell_lat, cell_lon LIMIT 20
"""


def map_tile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate photos into one marker per map tile and zoom level, to avoid rendering every photo."""
    return geo.map_tile_counts(read_table(spark, sf_dir, "photo_catalog"))


MAP_TILE_COUNTS_SQL = f"""
SELECT zoom,
       greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (longitude + 180) / 360)))::BIGINT AS tile_x,
       greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)))::BIGINT
           AS tile_y,
       count(*) AS n, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM (SELECT latitude, longitude, unnest(range(11)) AS zoom FROM {PHOTOS_SQL} WHERE on_earth) GROUP BY ALL
"""


def hotspot_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge adjacent dense grid cells into regions of arbitrary shape (connected components)."""
    return regions.hotspot_regions(read_table(spark, sf_dir, "photo_catalog"))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT floor(4 * latitude)::BIGINT AS y, floor(4 * if(longitude = 180, -180, longitude))::BIGINT AS x, count(*) AS n
    FROM {PHOTOS_SQL} WHERE on_earth GROUP BY ALL HAVING n >= 5),
reached AS (
    SELECT y, x, n, [y, x] AS origin FROM dense
    UNION
    SELECT dense.y, dense.x, dense.n, origin
    FROM reached JOIN dense ON abs(dense.y - reached.y) <= 1 AND abs(dense.x - reached.x) IN (0, 1, 1439))
SELECT lowest[1] AS cell_lat, lowest[2] AS cell_lon, count(*) AS n_cells, sum(n)::BIGINT AS n_photos,
       max(n) AS peak_photos
FROM (SELECT y, x, n, min(origin) AS lowest FROM reached GROUP BY ALL) GROUP BY lowest
"""


def hotspot_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all photo locations around 20 centroids initialised from the hotspots."""
    return centers.hotspot_centers(read_table(spark, sf_dir, "photo_catalog"))


def approx_cameras_per_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct files and camera models per cell, to separate popular places from single-camera activity."""
    return geo.approx_cameras_per_cell(read_table(spark, sf_dir, "photo_catalog"))


def sample_map_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample up to 10 weighted markers per grid cell, so that sparse areas stay visible."""
    return geo.sample_map_points(read_table(spark, sf_dir, "photo_catalog"))
