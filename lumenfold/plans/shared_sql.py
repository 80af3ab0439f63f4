"""Subqueries shared by the SQL statements in this package."""

from lumenfold.schemas import CLASSES

CLASS_LIST_SQL = str(list(CLASSES))

IS_IMAGE_SQL = "(lower(path) LIKE '%.jpg' OR lower(path) LIKE '%.jpeg' OR lower(path) LIKE '%.png')"

EXIF_TIME_SQL = """
CASE WHEN regexp_full_match({0}, '[0-9]{{4}}:[0-9][0-9]:[0-9][0-9] ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND {0} >= '0001' THEN try_strptime({0}, '%Y:%m:%d %H:%M:%S') END
"""

# DuckDB's upper() maps characters one-to-one, so replace sharp s (U+00DF) with "SS" first to match Unicode casing.
PHOTOS_SQL = f"""(
SELECT *,
       width * height AS resolution,
       width / nullif(height, 0) AS aspect_ratio,
       CASE WHEN resolution < 1000000 THEN 'Low' WHEN resolution < 5000000 THEN 'Medium'
            WHEN resolution IS NOT NULL THEN 'High' END AS size_category,
       nullif(upper(replace(trim(camera_make, ' '), 'ß', 'SS')), '') AS known_maker,
       coalesce(known_maker, 'UNKNOWN') AS maker,
       coalesce(nullif(upper(replace(trim(camera_model, ' '), 'ß', 'SS')), ''), 'UNKNOWN') AS model,
       nullif(regexp_extract(file_name, '[0-9]{{8}}'), '') AS date_token,
       CASE WHEN date_token BETWEEN '16770922' AND '22620411'
            THEN try_strptime(date_token, '%Y%m%d')::DATE END AS date_from_name,
       {EXIF_TIME_SQL.format("datetime_original")} AS original_time,
       coalesce(original_time, {EXIF_TIME_SQL.format("datetime")}) AS captured_at,
       coalesce(isfinite(latitude) AND isfinite(longitude), false) AS located,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS on_earth,
       CASE WHEN on_earth THEN floor(latitude)::BIGINT END AS cell_lat,
       CASE WHEN on_earth THEN floor(longitude)::BIGINT END AS cell_lon
FROM photo_catalog)"""

LABELLED_SQL = f"""(
SELECT *,
       (list_position({CLASS_LIST_SQL}, semantic_bucket) - 1)::BIGINT AS label,
       'im' || photo_id || '.jpg' AS image_file,
       coalesce('im' || photo_id || '.jpg' IN (SELECT file_name FROM class_images), false) AS verified
FROM photo_labels WHERE list_contains({CLASS_LIST_SQL}, semantic_bucket))"""

CLASSES_SQL = f"(SELECT label, {CLASS_LIST_SQL}[label + 1] AS class_name FROM range({len(CLASSES)}) AS labels(label))"

SCORED_SQL = """(
SELECT run_id, split, epoch, batch_no, label,
       list_position(logits, list_max(logits)) - 1 AS prediction,
       ln(list_sum([exp(logit::DOUBLE - list_max(logits)) FOR logit IN logits]))
           + list_max(logits)::DOUBLE - logits[label + 1] AS loss,
       1 / greatest(1, coalesce(train_counts[label + 1], 1)) AS weight
FROM eval_scores LEFT JOIN training_runs USING (run_id)
WHERE label BETWEEN 0 AND 5 AND len(logits) = 6 AND len([logit FOR logit IN logits IF isfinite(logit)]) = 6)"""

# Template: format with ``keys``, the grouping columns that identify an evaluation.
EVALUATION_SQL = f"""(
WITH scored AS {SCORED_SQL},
batches AS (
    SELECT run_id, split, epoch, count(*) AS n, sum(weight * loss) AS losses, sum(weight) AS weights
    FROM scored GROUP BY run_id, split, epoch, batch_no),
losses AS (
    SELECT {{keys}}, sum(n * losses / weights) / sum(n) AS batch_loss, sum(losses) / sum(weights) AS global_loss
    FROM batches GROUP BY ALL),
truths AS (
    SELECT {{keys}}, label, count(*) AS support, count_if(label = prediction) AS correct FROM scored GROUP BY ALL),
guesses AS (SELECT {{keys}}, prediction AS label, count(*) AS predicted FROM scored GROUP BY ALL),
quality AS (
    SELECT {{keys}}, sum(support)::BIGINT AS n, sum(correct)::BIGINT AS n_correct,
           sum(correct) / sum(support) AS accuracy,
           sum(support * 2 * correct / (support + coalesce(predicted, 0))) / sum(support) AS weighted_f1
    FROM truths LEFT JOIN guesses USING ({{keys}}, label) GROUP BY ALL)
SELECT * FROM quality JOIN losses USING ({{keys}}))"""
