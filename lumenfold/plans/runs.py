"""Queries on the history and results of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from lumenfold.operators import runs
from lumenfold.plans.shared_sql import CLASS_LIST_SQL, EVALUATION_SQL
from lumenfold.sources.storage import new_work_dir
from lumenfold.sources.tables import read_table, read_tables
from lumenfold.sources.versions import publish_json


def training_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute training and validation metrics per run and epoch from the batch logs and raw scores."""
    return runs.training_history(
        *read_tables(spark, sf_dir, "train_batches", "eval_scores", "training_runs")
    )


TRAINING_PROGRESS_SQL = """
SELECT run_id, epoch, count(*) AS n_batches, sum(n_rows)::BIGINT AS rows_seen,
       sum(loss * n_rows) / nullif(sum(n_rows) FILTER (loss IS NOT NULL), 0) AS train_loss,
       sum(n_correct) / nullif(sum(n_rows), 0) AS train_acc, max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT * FROM train_batches) GROUP BY run_id, epoch
"""

TRAINING_HISTORY_SQL = f"""
SELECT run_id, epoch, train_loss, train_acc, batch_loss AS val_loss, accuracy AS val_acc, weighted_f1 AS val_f1
FROM ({TRAINING_PROGRESS_SQL})
LEFT JOIN (SELECT * FROM {EVALUATION_SQL.format(keys="run_id, split, epoch")} WHERE split = 'val') USING (run_id, epoch)
"""


def improving_epochs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag the epochs at which a run would save a new best checkpoint."""
    return runs.improving_epochs(read_table(spark, sf_dir, "epoch_metrics"))


IMPROVING_EPOCHS_SQL = """
SELECT *, greatest(0, max(val_f1) OVER earlier) AS best_before, coalesce(val_f1 > best_before, false) AS improved
FROM (SELECT DISTINCT run_id, epoch, if(isnan(val_f1), NULL, val_f1) AS val_f1 FROM epoch_metrics)
WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def best_epoch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's best epoch by validation F1."""
    return runs.best_epoch(read_table(spark, sf_dir, "epoch_metrics"))


BEST_EPOCH_SQL = """
SELECT run_id, n_epochs, coalesce(epoch, 0) AS best_epoch, coalesce(val_f1, 0) AS best_val_f1, val_acc AS best_val_acc
FROM (SELECT run_id, count(DISTINCT epoch) AS n_epochs FROM epoch_metrics GROUP BY run_id)
LEFT JOIN (
    SELECT * FROM epoch_metrics WHERE val_f1 > 0 AND NOT isnan(val_f1)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_f1 DESC, epoch) = 1) USING (run_id)
"""


def history_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's history as one JSON object of per-epoch lists, and read it back."""
    return publish_json(
        runs.history_lists(read_table(spark, sf_dir, "epoch_metrics")),
        new_work_dir(spark, "history"),
    )


HISTORY_LISTS_SQL = """
SELECT run_id, list(epoch ORDER BY epoch) AS epochs, list(train_loss ORDER BY epoch) AS train_loss,
       list(train_acc ORDER BY epoch) AS train_acc, list(val_loss ORDER BY epoch) AS val_loss,
       list(val_acc ORDER BY epoch) AS val_acc, list(val_f1 ORDER BY epoch) AS val_f1
FROM (SELECT DISTINCT * FROM epoch_metrics) GROUP BY run_id
"""


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the final results of each finished run as one JSON object, and read them back."""
    tables = read_tables(spark, sf_dir, "training_runs", "epoch_metrics", "eval_scores")
    return publish_json(runs.run_summary(*tables), new_work_dir(spark, "results"))


RUN_SUMMARY_SQL = f"""
SELECT run_id, accuracy AS test_accuracy, weighted_f1 AS test_f1_weighted, batch_loss AS test_loss,
       coalesce(best_epoch, 0) AS best_epoch, coalesce(best_val_f1, 0) AS best_val_f1, epochs AS total_epochs,
       model_name, 6::BIGINT AS num_classes, {CLASS_LIST_SQL} AS classes,
       round((epoch_us(finished_at) - epoch_us(started_at)) / 6000000) / 10 AS training_time_minutes, finished_at
FROM training_runs
LEFT JOIN ({BEST_EPOCH_SQL}) USING (run_id)
LEFT JOIN (SELECT * FROM {EVALUATION_SQL.format(keys="run_id, split")} WHERE split = 'test') USING (run_id)
WHERE finished_at IS NOT NULL
"""


def compare_run_settings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare hyperparameter combinations by the best validation F1 of their runs."""
    return runs.compare_run_settings(
        *read_tables(spark, sf_dir, "training_runs", "epoch_metrics")
    )


COMPARE_RUN_SETTINGS_SQL = f"""
SELECT lr, batch_size, freeze_backbone, count(*) AS n_runs, avg(best_val_f1) AS mean_best_f1,
       max(best_val_f1) AS top_f1, first(run_id ORDER BY best_val_f1 DESC, run_id) AS top_run_id
FROM training_runs JOIN ({BEST_EPOCH_SQL}) USING (run_id) GROUP BY ALL
"""
