"""Pixel counts, aspect ratios and size categories."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

# Minimum pixel counts for the Medium and High categories.
MEDIUM_PIXELS, HIGH_PIXELS = 1_000_000, 5_000_000


def has_size(width: str = "width", height: str = "height") -> Column:
    return expr(f"{width} IS NOT NULL AND {height} IS NOT NULL")


def resolution(width: str = "width", height: str = "height") -> Column:
    """Return the exact pixel count; null on 64-bit overflow."""
    return expr(f"try_multiply(bigint({width}), {height})")


def pixel_area(width: str = "width", height: str = "height") -> Column:
    """Return the pixel count as a double to avoid overflow."""
    return expr(f"double({width}) * {height}")


def aspect_ratio(width: str = "width", height: str = "height") -> Column:
    """Return width divided by height; null if the height is zero."""
    return try_divide(width, height)


def size_category(width: str = "width", height: str = "height") -> Column:
    """Bucket the pixel count into ``Low``, ``Medium`` or ``High``; null if either dimension is null."""
    area = f"double({width}) * {height}"
    return expr(f"""CASE WHEN {area} >= {HIGH_PIXELS} THEN 'High'
                 WHEN {area} >= {MEDIUM_PIXELS} THEN 'Medium'
                 WHEN {area} < {MEDIUM_PIXELS} THEN 'Low' END""")
