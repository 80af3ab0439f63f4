"""Hotspot centers: k-means over all photo coordinates, initialized from the grid cells with the most photos.

MLlib's DataFrame k-means supports neither custom initial centers nor a tie-breaking rule, so Lloyd's algorithm is
implemented here. Each iteration is one native aggregation that returns ``k`` rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumenfold.functions.positions import has_valid_coordinates
from lumenfold.functions.sql import exprs
from lumenfold.operators.geo import geo_hotspots
from lumenfold.sources.tables import create_small_df

Position = tuple[float, float]

CENTERS_SCHEMA = (
    "center_no bigint, center_latitude double, center_longitude double, n bigint"
)


def hotspot_centers(
    catalog: DataFrame, k: int = 20, max_iterations: int = 20
) -> DataFrame:
    """Return up to ``k`` cluster centers with their photo counts, using Euclidean distance in degrees.

    Centers are numbered from 1, matching the hotspots that initialize them. Ties go to the lower number, and an
    empty cluster keeps its center. Iteration stops when no assignment changes.
    """
    # There are no nulls to fill, but non-nullable columns keep the generated distance code short.
    points = (
        catalog.filter(has_valid_coordinates())
        .select("latitude", "longitude")
        .fillna(0.0)
        .persist()
    )
    nearest_center = expr(
        "array_position(distances, array_min(distances)) - 1 AS center"
    )
    # Detect convergence with a checksum of each cluster's members, since floating-point means vary with summation order.
    agg_exprs = exprs(
        "count(*) AS n",
        "avg(latitude) AS latitude",
        "avg(longitude) AS longitude",
        "sum(shiftright(xxhash64(latitude, longitude), 40)) AS members",
    )
    try:
        hotspots = sorted(
            geo_hotspots(points, k).collect(), key=lambda cell: cell.ranking
        )
        centers = [(cell.mean_latitude, cell.mean_longitude) for cell in hotspots]
        assignment = {}
        for _ in range(max_iterations if centers else 0):
            clusters = (
                points.selectExpr("*", _squared_distances_sql(centers))
                .groupBy(nearest_center)
                .agg(*agg_exprs)
                .collect()
            )
            for cluster in clusters:
                centers[cluster.center] = (cluster.latitude, cluster.longitude)
            previous_assignment, assignment = assignment, {
                cluster.center: (cluster.n, cluster.members) for cluster in clusters
            }
            if assignment == previous_assignment:
                break
    finally:
        points.unpersist()
    rows = [
        (index + 1, *center, assignment.get(index, (0,))[0])
        for index, center in enumerate(centers)
    ]
    return create_small_df(catalog.sparkSession, rows, CENTERS_SCHEMA)


def _squared_distances_sql(centers: list[Position]) -> str:
    deltas = (
        (f"(latitude - {latitude!r}D)", f"(longitude - {longitude!r}D)")
        for latitude, longitude in centers
    )
    distances = ", ".join(
        f"{delta_lat} * {delta_lat} + {delta_lon} * {delta_lon}"
        for delta_lat, delta_lon in deltas
    )
    return f"array({distances}) AS distances"
