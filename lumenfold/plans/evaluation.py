"""Queries that compute evaluation metrics from the logits of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import evaluation
from lumenfold.plans.shared_sql import CLASS_LIST_SQL, EVALUATION_SQL, SCORED_SQL
from lumenfold.sources.tables import read_table

EPOCH_METRICS_SQL = EVALUATION_SQL.format(keys="run_id, split, epoch")


def weighted_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute batch-averaged and global class-weighted cross-entropy per run, split and epoch."""
    metrics = evaluation.evaluate(
        _load_predictions(spark, sf_dir), read_table(spark, sf_dir, "training_runs")
    )
    return metrics.select(*evaluation.EVALUATION_KEYS, "n", "batch_loss", "global_loss")


WEIGHTED_LOSS_SQL = (
    f"SELECT run_id, split, epoch, n, batch_loss, global_loss FROM {EPOCH_METRICS_SQL}"
)


def accuracy_and_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted F1 per run, split and epoch."""
    return evaluation.accuracy_and_f1(_load_predictions(spark, sf_dir))


ACCURACY_AND_F1_SQL = f"SELECT run_id, split, epoch, n, n_correct, accuracy, weighted_f1 FROM {EPOCH_METRICS_SQL}"


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's test photos by true and predicted class."""
    return evaluation.confusion_matrix(
        _load_predictions(spark, sf_dir).filter("split = 'test'"), ["run_id"]
    )


CONFUSION_MATRIX_SQL = f"""
WITH tested AS (SELECT * FROM {SCORED_SQL} WHERE split = 'test'),
grid AS (
    SELECT run_id, cell // 6 AS label, cell % 6 AS prediction
    FROM (SELECT run_id, unnest(range(36)) AS cell FROM (SELECT DISTINCT run_id FROM tested)))
SELECT run_id, label, prediction, {CLASS_LIST_SQL}[label + 1] AS label_name,
       {CLASS_LIST_SQL}[prediction + 1] AS prediction_name, count(split) AS n
FROM grid LEFT JOIN tested USING (run_id, label, prediction) GROUP BY ALL
"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support on each run's test set, with summary rows."""
    return evaluation.classification_report(
        _load_predictions(spark, sf_dir).filter("split = 'test'"), ["run_id"]
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH matrix AS ({CONFUSION_MATRIX_SQL}),
truths AS (
    SELECT run_id, label_name AS item, sum(n)::BIGINT AS support, sum(n) FILTER (label = prediction) AS correct
    FROM matrix GROUP BY ALL),
guesses AS (SELECT run_id, prediction_name AS item, sum(n) AS predicted FROM matrix GROUP BY ALL),
classes AS (
    SELECT *, if(correct = 0, 0, correct / predicted) AS p, if(correct = 0, 0, correct / support) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f
    FROM truths JOIN guesses USING (run_id, item))
SELECT run_id, item, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes WHERE support + predicted > 0 GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(support * p) / sum(support), sum(support * r) / sum(support),
       sum(support * f) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id
"""


def class_ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC and average precision per class on each run's test set."""
    return evaluation.class_ranking_quality(
        _load_predictions(spark, sf_dir).filter("split = 'test'"), ["run_id"]
    )


CLASS_RANKING_QUALITY_SQL = f"""
WITH margins AS (
    SELECT run_id, c AS label, label = c AS is_positive,
           logits[c + 1]::DOUBLE - list_max([logit FOR logit, place IN logits IF place != c + 1]) AS margin
    FROM eval_scores, range(6) AS classes(c)
    WHERE split = 'test' AND label BETWEEN 0 AND 5 AND len(logits) = 6 AND len([x FOR x IN logits IF isfinite(x)]) = 6),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM margins),
positives AS (
    SELECT run_id, label, avg((sign(p.margin - o.margin) + 1) / 2) FILTER (NOT o.is_positive) AS share_beaten,
           avg(o.is_positive::INTEGER) FILTER (o.margin >= p.margin) AS precision_there
    FROM numbered p JOIN numbered o USING (run_id, label) WHERE p.is_positive GROUP BY run_id, label, p.row_no),
counts AS (
    SELECT run_id, label, {CLASS_LIST_SQL}[label + 1] AS class_name,
           count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative
    FROM margins GROUP BY run_id, label)
SELECT counts.*, avg(share_beaten) AS roc_auc, avg(precision_there) AS average_precision
FROM counts LEFT JOIN positives USING (run_id, label) GROUP BY ALL
"""


def _load_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(read_table(spark, sf_dir, "eval_scores"))
