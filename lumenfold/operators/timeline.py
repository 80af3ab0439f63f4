"""Capture time analysis based on file name dates and EXIF timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hour, month

from lumenfold.functions import dates
from lumenfold.functions.positions import has_valid_coordinates
from lumenfold.functions.sql import exprs
from lumenfold.operators.cameras import with_camera_names
from lumenfold.operators.filters import with_non_null_column
from lumenfold.operators.sizes import filter_dimensions


def with_name_date(catalog: DataFrame) -> DataFrame:
    """Add the file name's ``date_token``, and the ``date_from_name`` and ``photo_year`` parsed from it."""
    return catalog.select(
        "*",
        dates.date_token().alias("date_token"),
        dates.parse_name_date().alias("date_from_name"),
        dates.photo_year().alias("photo_year"),
    )


def filter_dated(catalog: DataFrame) -> DataFrame:
    """Keep photos whose file name contains a date, adding the same columns as ``with_name_date``."""
    with_token = catalog.withColumn("date_token", dates.date_token())
    return with_non_null_column(
        with_token, "date_from_name", dates.parse_name_date()
    ).withColumn("photo_year", dates.photo_year())


def photos_per_year(catalog: DataFrame) -> DataFrame:
    """Count photos with known dimensions by the year in their file name."""
    return (
        filter_dated(filter_dimensions(catalog))
        .groupBy("photo_year")
        .agg(expr("count(*) AS n"))
    )


def with_capture_time(catalog: DataFrame) -> DataFrame:
    """Add ``captured_at`` and ``time_source``, the name of the EXIF column it was parsed from."""
    parsed = catalog.withColumns(
        {
            "_original": dates.parse_exif_time("datetime_original"),
            "_changed": dates.parse_exif_time("datetime"),
        }
    )
    return parsed.selectExpr(
        "* EXCEPT (_original, _changed)",
        "coalesce(_original, _changed) AS captured_at",
        """CASE WHEN _original IS NOT NULL THEN 'datetime_original'
                WHEN _changed IS NOT NULL THEN 'datetime' END AS time_source""",
    )


def capture_hours(catalog: DataFrame) -> DataFrame:
    """Count photos by hour of day, with each hour's share and rank. Ties get the same rank."""
    hourly_counts = (
        with_non_null_column(catalog, "hour", hour(dates.resolve_capture_time()))
        .groupBy("hour")
        .agg(expr("count(*) AS n"))
    )
    return hourly_counts.selectExpr(
        "bigint(hour) AS capture_hour",
        "n",
        "n / sum(n) OVER () AS photo_share",
        "bigint(rank() OVER (ORDER BY n DESC)) AS ranking",
    )


def capture_seasons(catalog: DataFrame) -> DataFrame:
    """Count photos by month across all years, with the total for each month's season."""
    return (
        with_non_null_column(catalog, "month", month(dates.resolve_capture_time()))
        .groupBy("month")
        .agg(expr("count(*) AS n"))
        .withColumn("season", dates.season("month"))
        .selectExpr(
            "bigint(month) AS capture_month",
            "season",
            "n",
            "sum(n) OVER (PARTITION BY season) AS season_n",
        )
    )


def seasons_by_hemisphere(catalog: DataFrame) -> DataFrame:
    """Count photos by hemisphere and local season, with each season's share of the hemisphere total."""
    return (
        with_non_null_column(
            catalog.filter(has_valid_coordinates()),
            "month",
            month(dates.resolve_capture_time()),
        )
        .selectExpr("month", "latitude < 0 AS southern")
        .groupBy(
            expr("if(southern, 'south', 'north') AS hemisphere"),
            dates.local_season("month", "southern").alias("local_season"),
        )
        .agg(expr("count(*) AS n"))
        .selectExpr(
            "*", "n / sum(n) OVER (PARTITION BY hemisphere) AS hemisphere_share"
        )
    )


def date_source_agreement(catalog: DataFrame) -> DataFrame:
    """Count photos by maker and by how the file name date compares with the EXIF capture date."""
    with_dates = with_name_date(with_camera_names(catalog)).withColumn(
        "exif_date", dates.resolve_capture_time().cast("date")
    )
    agreement = """CASE WHEN date_from_name = exif_date THEN 'same_day'
                        WHEN date_from_name < exif_date THEN 'name_earlier'
                        WHEN date_from_name > exif_date THEN 'name_later'
                        WHEN date_from_name IS NOT NULL THEN 'name_only'
                        WHEN exif_date IS NOT NULL THEN 'exif_only'
                        ELSE 'neither' END AS agreement"""
    return with_dates.groupBy(*exprs("maker", agreement)).agg(expr("count(*) AS n"))
