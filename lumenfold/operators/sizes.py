"""Image dimension, resolution and aspect ratio statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumenfold.functions.sizes import (
    aspect_ratio,
    has_size,
    pixel_area,
    resolution,
    size_category,
)
from lumenfold.operators.ranking import top_k
from lumenfold.operators.statistics import histogram


def filter_dimensions(catalog: DataFrame) -> DataFrame:
    """Keep photos that have both a width and a height."""
    return catalog.filter(has_size())


def with_dimensions(catalog: DataFrame) -> DataFrame:
    """Keep photos with known dimensions and add ``resolution``, ``aspect_ratio`` and ``size_category``."""
    return filter_dimensions(catalog).withColumns(
        {
            "resolution": resolution(),
            "aspect_ratio": aspect_ratio(),
            "size_category": size_category(),
        }
    )


def size_category_counts(catalog: DataFrame) -> DataFrame:
    """Count low, medium and high resolution photos, ranked by count."""
    counts = (
        filter_dimensions(catalog)
        .groupBy(size_category().alias("size_category"))
        .agg(expr("count(*) AS n"))
    )
    return top_k(counts, 3, largest=["n"], smallest=["size_category"])


def top_resolutions(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most common pixel counts. Portrait and landscape shots from one sensor are grouped together."""
    counts = (
        filter_dimensions(catalog)
        .groupBy(resolution().alias("resolution"))
        .agg(expr("count(*) AS n"))
    )
    return top_k(counts, k, largest=["n"], smallest=["resolution"])


def resolution_histogram(catalog: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram of pixel counts."""
    return histogram(catalog, pixel_area(), [n_bins]).drop("n_bins")


def aspect_histogram(
    catalog: DataFrame, bin_counts: Sequence[int] = (20, 10)
) -> DataFrame:
    """Compute an aspect ratio histogram for each entry in ``bin_counts``."""
    return histogram(catalog, aspect_ratio(), bin_counts)
