"""Catalog summary reports in long format: ``section, item, n``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumenfold.functions.dates import resolve_capture_time, season
from lumenfold.functions.sizes import aspect_ratio, has_size, pixel_area, size_category
from lumenfold.functions.sql import exprs
from lumenfold.operators.cameras import with_camera_names
from lumenfold.operators.geo import geo_hotspots
from lumenfold.operators.ranking import top_k
from lumenfold.operators.statistics import bin_index, value_range
from lumenfold.operators.timeline import with_name_date
from lumenfold.sources.storage import checkpoint


def preview(catalog: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by path and modification time, numbered by ``row_no``."""
    first_rows = top_k(catalog, n_rows, smallest=["path", "modified_at"])
    return first_rows.selectExpr("ranking AS row_no", "* EXCEPT (ranking)")


def catalog_report(catalog: DataFrame, n_hotspots: int = 20) -> DataFrame:
    """Count photos by location (``hotspot``), ``maker``, time (``hour``, ``season``), ``iso`` and ``size_category``."""
    photos = with_camera_names(catalog).select(
        "maker",
        "iso",
        size_category().alias("size_category"),
        resolve_capture_time().alias("captured_at"),
        expr("hour(captured_at) AS hour"),
        season("month(captured_at)").alias("season"),
    )
    sections = [
        (section, section)
        for section in ("maker", "hour", "season", "iso", "size_category")
    ]
    hotspots = geo_hotspots(catalog, n_hotspots).selectExpr(
        "'hotspot'", "concat(cell_lat, ',', cell_lon)", "n"
    )
    return _count_by_section(photos, sections, weight="1").union(hotspots)


def folder_profile(
    catalog: DataFrame, n_bins: int = 20, n_resolutions: int = 10
) -> DataFrame:
    """Report totals, missing metadata, size categories, area and aspect histograms, top resolutions and yearly counts.

    The catalog is scanned once and pre-aggregated; every section is derived from the checkpointed counts.
    """
    null_flags = exprs(
        "datetime IS NULL AS no_datetime", "camera_model IS NULL AS no_model"
    )
    counts = checkpoint(
        with_name_date(catalog)
        .groupBy("width", "height", "photo_year", *null_flags)
        .count()
    ).withColumns(
        {
            "sized": has_size(),
            "area": pixel_area(),
            "aspect": aspect_ratio(),
            "size_category": size_category(),
        }
    )
    binned = counts.select(
        "*",
        value_range(counts, "area").alias("area_ends"),
        value_range(counts, "aspect").alias("aspect_ends"),
    ).withColumns(
        {
            f"{column}_bin": bin_index(column, f"{column}_ends", n_bins)
            for column in ("area", "aspect")
        }
    )
    sections = [
        ("total", "'images'"),
        ("total", "if(sized, 'sized', NULL)"),
        ("missing", "if(sized AND no_datetime, 'datetime', NULL)"),
        ("missing", "if(sized AND no_model, 'camera_model', NULL)"),
        ("size_category", "size_category"),
        (
            "resolution_bin",
            f"if(area IS NULL, NULL, if(area_ends.is_flat, {n_bins // 2}, area_bin))",
        ),
        (
            "aspect_bin",
            f"if(aspect IS NULL, NULL, if(aspect_ends.is_flat, {n_bins // 2}, aspect_bin))",
        ),
        ("year", "if(sized, photo_year, NULL)"),
    ]
    resolution_counts = (
        counts.filter("sized")
        .groupBy(expr("cast(width AS DECIMAL(19, 0)) * height AS resolution"))
        .agg(expr("sum(count) AS n"))
    )
    top_resolutions = top_k(
        resolution_counts, n_resolutions, largest=["n"], smallest=["resolution"]
    )
    top_section = top_resolutions.selectExpr(
        "'top_resolution'", "string(resolution)", "n"
    )
    return _count_by_section(binned, sections, weight="count").union(top_section)


def _count_by_section(
    df: DataFrame, sections: Sequence[tuple[str, str]], weight: str
) -> DataFrame:
    """Unpivot and count all ``(section name, item SQL expression)`` pairs in one pass, skipping null items."""
    stack_args = ", ".join(
        f"'{section}', string({item_sql})" for section, item_sql in sections
    )
    unpivoted = df.selectExpr(
        f"stack({len(sections)}, {stack_args}) AS (section, item)",
        f"{weight} AS weight",
    )
    return (
        unpivoted.filter("item IS NOT NULL")
        .groupBy("section", "item")
        .agg(expr("sum(weight) AS n"))
    )
