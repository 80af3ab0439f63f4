"""Photo statistics by camera maker and model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, year

from lumenfold.functions.dates import resolve_capture_time
from lumenfold.functions.sql import change_case
from lumenfold.operators.filters import with_non_null_column
from lumenfold.operators.ranking import PRECEDING_ROWS_FRAME, top_k_per_group

UNKNOWN = "UNKNOWN"


def with_camera_names(catalog: DataFrame, unknown: str | None = UNKNOWN) -> DataFrame:
    """Add ``maker`` and ``model``: the trimmed, uppercased EXIF names, or ``unknown`` if null or blank."""
    return catalog.withColumns(
        {
            name: coalesce(
                expr(change_case("upper", f"nullif(trim({source_col}), '')")),
                lit(unknown),
            )
            for name, source_col in (
                ("maker", "camera_make"),
                ("model", "camera_model"),
            )
        }
    )


def device_profile(catalog: DataFrame, per_model: bool = False) -> DataFrame:
    """Count photos per maker, or per maker and model, with each group's share and rank. Ties get the same rank."""
    keys = ["maker", "model"] if per_model else ["maker"]
    counts = with_camera_names(catalog).groupBy(*keys).agg(expr("count(*) AS n"))
    # Corrupt tags can produce any number of names, but N photos have at most sqrt(2N) distinct counts. Rank the
    # distinct counts to keep the single-partition window small.
    ranks = (
        counts.groupBy("n")
        .count()
        .selectExpr(
            "n",
            "n / sum(n * count) OVER () AS photo_share",
            f"1 + coalesce(sum(count) OVER (ORDER BY n DESC {PRECEDING_ROWS_FRAME}), 0) AS ranking",
        )
    )
    return counts.join(broadcast(ranks), "n").select(
        *keys, "n", "photo_share", "ranking"
    )


def top_models_per_maker(catalog: DataFrame, k: int = 5) -> DataFrame:
    """Return each maker's ``k`` most used models, with their share of the maker's photos."""
    counts = (
        with_camera_names(catalog).groupBy("maker", "model").agg(expr("count(*) AS n"))
    )
    maker_totals = counts.groupBy("maker").agg(expr("sum(n) AS maker_n"))
    top_models = top_k_per_group(counts, k, ["maker"], "n DESC, model")
    return top_models.join(maker_totals, "maker").selectExpr(
        "maker", "model", "ranking", "n", "n / maker_n AS share_of_maker"
    )


def maker_share_by_year(catalog: DataFrame) -> DataFrame:
    """Compute each maker's share of photos per year, along with its share in the previous calendar year.

    ``previous_share`` is 0 if the previous year has photos but none from this maker, and null if it has no photos.
    """
    counts = (
        with_non_null_column(
            with_camera_names(catalog),
            "capture_year",
            year(resolve_capture_time()).cast("bigint"),
        )
        .groupBy("capture_year", "maker")
        .agg(expr("count(*) AS n"))
    )
    previous_year_window = (
        "ORDER BY capture_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    # Years have four digits, which bounds the size of both this table and each maker's window partition.
    year_totals = (
        counts.groupBy("capture_year")
        .agg(expr("sum(n) AS year_n"))
        .selectExpr(
            "*", f"sum(year_n) OVER ({previous_year_window}) AS previous_year_n"
        )
    )
    return counts.join(broadcast(year_totals), "capture_year").selectExpr(
        "capture_year",
        "maker",
        "n",
        "n / year_n AS year_share",
        f"coalesce(sum(n) OVER (PARTITION BY maker {previous_year_window}), 0) / previous_year_n AS previous_share",
    )
