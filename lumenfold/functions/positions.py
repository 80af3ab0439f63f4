"""GPS coordinates, grid cells and map tiles."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def dms_to_decimal(dms: str, hemisphere: str | None = None) -> Column:
    """Convert a degrees, minutes, seconds array to decimal degrees; negative if ``hemisphere`` is S or W."""
    degrees = f"(get({dms}, 0) + get({dms}, 1) / 60 + get({dms}, 2) / 3600)"
    return expr(
        f"if({hemisphere} IN ('S', 'W'), 0 - {degrees}, {degrees})"
        if hemisphere
        else degrees
    )


def has_finite_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are finite, regardless of range. NaN fails because Spark sorts it above infinity."""
    finite = "{0} > double('-inf') AND {0} < double('inf')"
    return expr(f"{finite.format(latitude)} AND {finite.format(longitude)}")


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]."""
    return expr(
        f"{latitude} >= -90 AND {latitude} <= 90 AND {longitude} >= -180 AND {longitude} <= 180"
    )


def great_circle_km(start: str, end: str) -> str:
    """Return SQL for the haversine distance between two ``latitude, longitude`` structs; null if either is null."""
    lat_term, lon_term = (
        f"pow(sin(radians({end}.{axis} - {start}.{axis}) / 2), 2)"
        for axis in ("latitude", "longitude")
    )
    haversine = f"({lat_term} + cos(radians({start}.latitude)) * cos(radians({end}.latitude)) * {lon_term})"
    return f"{2 * EARTH_RADIUS_KM} * atan2(sqrt({haversine}), sqrt(greatest(1 - {haversine}, 0)))"


def grid_cell(coordinate: str, cell_degrees: float = 1.0) -> Column:
    """Return the index of the grid row or column containing a coordinate."""
    return expr(f"floor({coordinate} / {cell_degrees}D)")


def tile_x(longitude: str, zoom: int) -> Column:
    """Return the Web Mercator tile column."""
    return _tile_index(f"({longitude} + 180) / 360", zoom)


def tile_y(latitude: str, zoom: int) -> Column:
    """Return the Web Mercator tile row. Latitudes beyond the limit of about 85 degrees are clamped to the edge rows."""
    return _tile_index(
        f"(1 - asinh(tan(radians(greatest(-89, least(89, {latitude}))))) / pi()) / 2",
        zoom,
    )


def _tile_index(map_fraction: str, zoom: int) -> Column:
    return expr(
        f"greatest(0, least({2**zoom - 1}, floor({2**zoom} * ({map_fraction}))))"
    )
