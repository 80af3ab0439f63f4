"""Derive semantic classes from user tags and profile the photos in each class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from lumenfold.functions.dates import resolve_capture_time
from lumenfold.functions.labels import (
    decode_label,
    encode_label,
    is_known_class,
    parse_photo_id,
)
from lumenfold.functions.paths import is_image
from lumenfold.functions.positions import has_valid_coordinates
from lumenfold.functions.sizes import resolution
from lumenfold.functions.sql import change_case, exprs
from lumenfold.operators.cameras import with_camera_names
from lumenfold.operators.distribution import lookup_join
from lumenfold.operators.ranking import top_k_per_group
from lumenfold.operators.statistics import mark_middle_values
from lumenfold.schemas import CLASSES


def list_photos(
    files_df: DataFrame, class_images_df: DataFrame | None = None
) -> DataFrame:
    """List distinct image paths in a directory tree and a classifier's folder. Only the latter have a ``photo_id``."""
    photos_df = files_df.selectExpr("path", "bigint(NULL) AS photo_id")
    if class_images_df is not None:
        photos_df = photos_df.union(
            class_images_df.select("file_name", parse_photo_id())
        )
    return (
        photos_df.filter(is_image())
        .groupBy("path")
        .agg(F.max("photo_id").alias("photo_id"))
    )


def derive_semantic_buckets(
    photos_df: DataFrame, tags_df: DataFrame, keywords_df: DataFrame
) -> DataFrame:
    """Add each photo's normalised ``tags``, ``semantic_bucket`` and supporting tags (``evidence``), keyed by ``path``.

    Tags and keywords are trimmed and lowercased before matching. Each distinct tag counts as one vote for every class
    that lists it as a keyword. The class with the most votes is assigned, with ties broken by class order. Photos with
    no matching tags are labelled ``other``, and untagged photos ``unknown``.
    """
    exploded_df = tags_df.selectExpr("path", "explode(tags) AS tag").selectExpr(
        "path", _normalize_tag_sql("tag")
    )
    # Deduplicate before collect_list, so a heavily tagged photo needs no more memory than its output row.
    distinct_tags_df = exploded_df.filter("path IS NOT NULL AND tag != ''").distinct()
    tag_classes_df = lookup_join(
        distinct_tags_df, _build_tag_class_masks(keywords_df), "tag", ["path"], "left"
    )
    votes_sql = ", ".join(
        f"count_if(bit_get(classes, {label}) = 1)" for label in range(len(CLASSES))
    )
    agg_exprs = exprs(
        "sort_array(collect_list(struct(tag, classes))) AS ballots",
        f"array({votes_sql}) AS votes",
    )
    scored_df = photos_df.join(
        tag_classes_df.groupBy("path").agg(*agg_exprs), "path", "left"
    )
    scored_df = scored_df.withColumn(
        "winner", expr("int(array_position(votes, nullif(array_max(votes), 0))) - 1")
    )
    return scored_df.select(
        *photos_df.columns,
        expr("coalesce(ballots.tag, array()) AS tags"),
        coalesce(
            decode_label("winner"), expr("if(ballots IS NULL, 'unknown', 'other')")
        ).alias("semantic_bucket"),
        expr(
            "coalesce(filter(ballots, b -> bit_get(b.classes, winner) = 1).tag, array()) AS evidence"
        ),
    )


def top_tags_per_bucket(
    labels_df: DataFrame, keywords_df: DataFrame, k: int = 20
) -> DataFrame:
    """Return each bucket's top ``k`` tags, with their share of its photos and their ``lift`` over all tagged photos.

    A tag that is characteristic of a bucket but is not a keyword may be missing from the keyword list.
    """
    # Append a null sentinel tag to count each bucket's photos in the same pass.
    exploded_df = labels_df.filter("size(tags) > 0").selectExpr(
        "semantic_bucket", "explode(array_append(tags, NULL)) AS tag"
    )
    counts_df = exploded_df.groupBy("semantic_bucket", "tag").agg(expr("count(*) AS n"))
    counts_df = counts_df.selectExpr(
        "*", "sum(n) OVER (PARTITION BY tag) AS n_anywhere"
    )
    ranked_df = top_k_per_group(
        counts_df, k + 1, ["semantic_bucket"], "n DESC, tag NULLS FIRST"
    )
    bucket_window = "OVER (PARTITION BY semantic_bucket)"
    top_tags_df = ranked_df.selectExpr(
        *("semantic_bucket", "tag", "ranking - 1 AS ranking", "n"),
        f"n / max(n) {bucket_window} AS share_of_bucket",
        f"(n / max(n) {bucket_window}) / (n_anywhere / max(n_anywhere) {bucket_window}) AS lift",
    )
    joined_df = top_tags_df.filter("ranking > 0").join(
        _build_tag_class_masks(keywords_df), "tag", "left"
    )
    return joined_df.selectExpr(
        *top_tags_df.columns, "classes IS NOT NULL AS is_keyword"
    )


def subject_profile(features_df: DataFrame) -> DataFrame:
    """Profile catalog rows by ``semantic_bucket``: most common cell, maker, hour and month; median resolution and ISO.

    Ties are broken by the lowest value. All statistics come from one frequency table, so no bucket is collected into
    a single task.
    """
    derived_columns = {
        "on_earth": has_valid_coordinates(),
        "captured_at": resolve_capture_time(),
        "resolution": resolution(),
    }
    unpivoted_df = (
        with_camera_names(features_df, unknown=None)
        .withColumns(derived_columns)
        .selectExpr(
            "semantic_bucket",
            """stack(7, 'photo', 0L, 0L, '', 'cell', if(on_earth, floor(latitude), NULL), floor(longitude), '',
                    'maker', 0L, 0L, maker, 'hour', bigint(hour(captured_at)), 0L, '',
                    'month', bigint(month(captured_at)), 0L, '', 'resolution', resolution, 0L, '', 'iso', iso, 0L, ''
           ) AS (measure, value, second, name)""",
        )
    )
    counts_df = unpivoted_df.dropna().groupBy(*unpivoted_df.columns).count()

    def mode_sql(column: str, measure: str) -> str:
        return f"min_by({column}, struct(-count, value, second, name)) FILTER (WHERE measure = '{measure}')"

    needs_median = expr("measure IN ('resolution', 'iso')")
    middle_values_df = mark_middle_values(
        counts_df.filter(needs_median), ["semantic_bucket", "measure"]
    ).filter("is_middle")
    agg_exprs = exprs(
        "sum(if(measure = 'photo', count, 0)) AS n",
        "sum(if(measure = 'cell', count, 0)) AS n_located",
        f"{mode_sql('value', 'cell')} AS cell_lat",
        f"{mode_sql('second', 'cell')} AS cell_lon",
        f"{mode_sql('name', 'maker')} AS top_maker",
        f"{mode_sql('value', 'hour')} AS peak_hour",
        f"{mode_sql('value', 'month')} AS peak_month",
        "avg(value) FILTER (WHERE measure = 'resolution') AS median_resolution",
        "avg(value) FILTER (WHERE measure = 'iso') AS median_iso",
    )
    return (
        counts_df.filter(~needs_median)
        .union(middle_values_df.select(*counts_df.columns))
        .groupBy("semantic_bucket")
        .agg(*agg_exprs)
    )


def _normalize_tag_sql(column: str) -> str:
    return change_case("lower", f"trim({column})") + " AS tag"


def _build_tag_class_masks(keywords_df: DataFrame) -> DataFrame:
    """Map each normalised keyword (``tag``) to a bitmask of the ``classes`` that list it."""
    labelled_df = keywords_df.filter(is_known_class()).select(
        expr(_normalize_tag_sql("keyword")), encode_label().alias("label")
    )
    return labelled_df.groupBy("tag").agg(
        expr("bit_or(shiftleft(1, int(label))) AS classes")
    )
