"""Technical quality metrics: ISO distributions, per-camera statistics and metadata completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hour

from lumenfold.functions.dates import resolve_capture_time
from lumenfold.functions.positions import has_finite_coordinates
from lumenfold.functions.sizes import HIGH_PIXELS, has_size, pixel_area
from lumenfold.functions.sql import exprs
from lumenfold.operators.cameras import UNKNOWN, with_camera_names
from lumenfold.operators.filters import with_non_null_column
from lumenfold.operators.ranking import magnitude_block_sql, with_running_aggregate
from lumenfold.operators.sizes import filter_dimensions
from lumenfold.operators.statistics import mark_middle_values

METRICS = ("resolution", "iso", "focal_length")
IS_FINITE_SQL = "abs(value) < double('inf')"


def missing_metadata(catalog_df: DataFrame) -> DataFrame:
    """Return one row counting photos with dimensions, and how many of them lack an EXIF time or a camera model.

    Empty strings do not count as missing.
    """
    return filter_dimensions(catalog_df).selectExpr(
        "count(*) AS n_photos",
        "sum(int(datetime IS NULL)) AS missing_datetime",
        "sum(int(camera_model IS NULL)) AS missing_camera",
    )


def metadata_completeness(catalog_df: DataFrame) -> DataFrame:
    """Count photos missing each metadata field at three grains: format and maker, format, and grand total."""
    count_conditions = {
        "n": "true",
        "no_size": "NOT sized",
        "no_datetime": "datetime IS NULL",
        "no_model": "camera_model IS NULL",
        "no_iso": "iso IS NULL",
        "no_position": "located IS NOT TRUE",
    }
    counts_df = (
        with_camera_names(catalog_df)
        .withColumns({"sized": has_size(), "located": has_finite_coordinates()})
        .groupBy(expr(f"coalesce(format, '{UNKNOWN}') AS file_format"), "maker")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                )
            )
        )
    )
    grains_df = counts_df.selectExpr(
        """stack(3, 'maker', file_format, maker, 'format', file_format, 'ALL', 'total', 'ALL', 'ALL')
           AS (grain, file_format, maker)""",
        *count_conditions,
    )
    # Unlike a rollup, adding a row of zeros produces a grand total even for an empty catalog.
    zero_total_df = catalog_df.sparkSession.sql(
        f"SELECT 'total', 'ALL', 'ALL'{', 0' * len(count_conditions)}"
    )
    agg_exprs = exprs(*(f"sum({name}) AS {name}" for name in count_conditions))
    return (
        grains_df.union(zero_total_df)
        .groupBy("grain", "file_format", "maker")
        .agg(*agg_exprs)
    )


def daily_coverage(catalog_df: DataFrame) -> DataFrame:
    """Count photos per file modification date: in total, with dimensions, with missing metadata, and geotagged.

    Rows are deduplicated before counting. Works in batch and streaming mode.
    """
    flags_df = catalog_df.withColumns(
        {"sized": has_size(), "located": has_finite_coordinates()}
    ).selectExpr(
        "path",
        "modified_at",
        "sized",
        "located",
        "sized AND datetime IS NULL AS no_datetime",
        "sized AND camera_model IS NULL AS no_camera",
    )
    agg_exprs = exprs(
        "count(*) AS n_photos",
        "count_if(sized) AS n_sized",
        "count_if(no_datetime) AS missing_datetime",
        "count_if(no_camera) AS missing_camera",
        "count_if(located) AS n_located",
    )
    return (
        flags_df.dropDuplicates()
        .groupBy(expr("date(modified_at) AS file_day"))
        .agg(*agg_exprs)
    )


def iso_distribution(catalog_df: DataFrame) -> DataFrame:
    """Return the photo count, share and cumulative share per ISO value."""
    counts_df = (
        catalog_df.filter("iso IS NOT NULL").groupBy("iso").agg(expr("count(*) AS n"))
    )
    return with_running_aggregate(
        counts_df, "sum", "n", order="iso", block=magnitude_block_sql("iso")
    ).selectExpr(
        "iso",
        "n",
        "n / overall AS photo_share",
        "(before + n) / overall AS cumulative_share",
    )


def iso_by_hour(catalog_df: DataFrame) -> DataFrame:
    """Compute the mean and exact median ISO per maker and hour of day."""
    keys = ["maker", "capture_hour"]
    with_hour_df = with_non_null_column(
        catalog_df.filter("iso IS NOT NULL"),
        "capture_hour",
        hour(resolve_capture_time()).cast("bigint"),
    )
    counts_df = (
        with_camera_names(with_hour_df)
        .groupBy(*keys, expr("double(iso) AS value"))
        .count()
    )
    agg_exprs = exprs(
        "sum(count) AS n",
        "sum(value * count) / sum(count) AS mean_iso",
        "avg(value) FILTER (WHERE is_middle) AS median_iso",
    )
    return mark_middle_values(counts_df, keys).groupBy(*keys).agg(*agg_exprs)


def camera_quality_profile(catalog_df: DataFrame) -> DataFrame:
    """Compute total and high-resolution photo counts and the exact median of each of ``METRICS`` per maker and model."""
    # Count null and non-finite values under a separate 'missing' metric so that no camera is dropped from the result.
    counts_df = (
        _unpivot_metrics(catalog_df, ["maker", "model"])
        .selectExpr(
            "maker",
            "model",
            f"if({IS_FINITE_SQL}, metric, 'missing') AS metric",
            f"if({IS_FINITE_SQL}, value, 0) AS value",
        )
        .groupBy("maker", "model", "metric", "value")
        .count()
    )
    agg_exprs = exprs(
        f"sum(count) div {len(METRICS)} AS n",
        *(
            f"avg(value) FILTER (WHERE is_middle AND metric = '{metric}') AS median_{metric}"
            for metric in METRICS
        ),
        f"sum(if(metric = 'resolution' AND value >= {HIGH_PIXELS}, count, 0)) AS n_high",
    )
    return (
        mark_middle_values(counts_df, ["maker", "model", "metric"])
        .groupBy("maker", "model")
        .agg(*agg_exprs)
    )


def approx_quality_quantiles(
    catalog_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate resolution, ISO and focal length quantiles per maker, with relative rank error up to ``1 / accuracy``."""
    percentiles_sql = (
        f"array({', '.join(f'{percentile}L' for percentile in percentiles)})"
    )
    fractions_sql = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    return (
        _unpivot_metrics(catalog_df, ["maker"])
        .filter(IS_FINITE_SQL)
        .groupBy("maker", "metric")
        .agg(
            *exprs(
                "count(*) AS n",
                f"percentile_approx(value, {fractions_sql}, {accuracy}) AS estimates",
            )
        )
        .selectExpr(
            "maker",
            "metric",
            "n",
            f"inline(arrays_zip({percentiles_sql}, estimates)) AS (pct, estimate)",
        )
        .select("maker", "metric", "pct", "n", "estimate")
    )


def _unpivot_metrics(catalog_df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot ``METRICS`` into one ``metric, value`` row per photo and metric."""
    metrics_df = with_camera_names(catalog_df).withColumn("resolution", pixel_area())
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in METRICS)
    return metrics_df.selectExpr(
        *keys, f"stack({len(METRICS)}, {stack_args}) AS (metric, value)"
    )
