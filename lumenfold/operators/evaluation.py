"""Classifier metrics from raw scores: loss, accuracy, F1, classification reports, confusion matrices and ranking.

``keys`` names the columns that identify an evaluation. Scores are pre-aggregated to a few sums per class, so a
run that holds most of the rows does not skew the shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumenfold.functions.labels import decode_label
from lumenfold.functions.numbers import cross_entropy, argmax, is_finite_vector
from lumenfold.functions.sql import exprs, string_literal
from lumenfold.operators.distribution import lookup_join
from lumenfold.operators.ranking import magnitude_block_sql, with_running_aggregate
from lumenfold.schemas import CLASSES

EVALUATION_KEYS = ("run_id", "split", "epoch")
LABELS = range(len(CLASSES))

COUNT_CONDITIONS = {
    "support": "label = {c}",
    "predicted": "prediction = {c}",
    "correct": "label = {c} AND prediction = {c}",
}

# Per-class metrics derived from the counts above; 0 / 0 is treated as 0.
METRIC_TEMPLATES = {
    "precision_score": "correct_{c} / greatest(predicted_{c}, 1)",
    "recall_score": "correct_{c} / greatest(support_{c}, 1)",
    "f1_score": "(2 * correct_{c} / greatest(support_{c} + predicted_{c}, 1))",
}


def _format_per_class(template: str) -> list[str]:
    return [template.format(c=label) for label in LABELS]


def _sum_over_classes_sql(template: str) -> str:
    return f"({' + '.join(_format_per_class(template))})"


N_ROWS_SQL = _sum_over_classes_sql("support_{c}")
ACCURACY_AND_F1_EXPRS = (
    f"{N_ROWS_SQL} AS n",
    f"{_sum_over_classes_sql('correct_{c}')} AS n_correct",
    "try_divide(n_correct, n) AS accuracy",
    f"try_divide({_sum_over_classes_sql('support_{c} * ' + METRIC_TEMPLATES['f1_score'])}, n) AS weighted_f1",
)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid label and one finite logit per class, and add their ``prediction``."""
    valid_df = scores.filter(f"label >= 0 AND label < {len(CLASSES)}").filter(
        is_finite_vector("logits", len(CLASSES))
    )
    return valid_df.withColumn("prediction", argmax())


def accuracy_and_f1(
    predictions: DataFrame, keys: Sequence[str] = EVALUATION_KEYS, weight: str = "1"
) -> DataFrame:
    """Compute total and correct row counts, accuracy and support-weighted F1. Each row counts ``weight`` times."""
    return _aggregate_class_counts(predictions, keys, weight).selectExpr(
        *keys, *ACCURACY_AND_F1_EXPRS
    )


def evaluate(
    predictions: DataFrame, runs: DataFrame, keys: Sequence[str] = EVALUATION_KEYS
) -> DataFrame:
    """Compute the ``accuracy_and_f1`` metrics and the cross-entropy, class-weighted by each run's inverse ``train_counts``.

    ``batch_loss`` averages the per-batch weighted means by batch size, matching what a training loop reports.
    ``global_loss`` is the weighted mean over all rows and does not depend on batching.
    """
    batch_keys = list(dict.fromkeys(["run_id", *keys, "epoch", "batch_no"]))
    with_loss = predictions.withColumn(
        "loss", cross_entropy("logits", "label", len(CLASSES))
    )
    batches = _aggregate_class_counts(
        with_loss,
        batch_keys,
        "1",
        *_format_per_class("sum(if(label = {c}, loss, 0)) AS loss_{c}"),
    )
    train_count = "greatest(get(train_counts, {c}), 1)"
    weighted_df = lookup_join(
        batches, runs.select("run_id", "train_counts"), "run_id", batch_keys, "left"
    ).selectExpr(
        "*",
        f"{_sum_over_classes_sql('loss_{c} / ' + train_count)} AS weighted_loss",
        f"{_sum_over_classes_sql('support_{c} / ' + train_count)} AS weight",
    )
    agg_exprs = exprs(
        *(
            sum_sql
            for count_name in COUNT_CONDITIONS
            for sum_sql in _format_per_class(
                f"sum({count_name}_{{c}}) AS {count_name}_{{c}}"
            )
        ),
        f"sum({N_ROWS_SQL} * weighted_loss / weight) / sum({N_ROWS_SQL}) AS batch_loss",
        "sum(weighted_loss) / sum(weight) AS global_loss",
    )
    return (
        weighted_df.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(*keys, *ACCURACY_AND_F1_EXPRS, "batch_loss", "global_loss")
    )


def class_scores(
    predictions: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute support, predicted and correct counts, precision, recall and F1 for every class, including empty ones."""
    templates = {
        count_name: f"{count_name}_{{c}}" for count_name in COUNT_CONDITIONS
    } | METRIC_TEMPLATES
    fields = ", ".join(f"{template} AS {name}" for name, template in templates.items())
    class_structs = (
        f"struct({label}L AS label, {string_literal(name)} AS class_name, {fields.format(c=label)})"
        for label, name in enumerate(CLASSES)
    )
    return _aggregate_class_counts(predictions, keys, weight).selectExpr(
        *keys, f"inline(array({', '.join(class_structs)}))"
    )


def classification_report(
    predictions: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by ``accuracy``, ``macro avg`` and ``weighted avg``.

    The macro average is taken over the classes that occur as a label or as a prediction.
    """

    def build_row_sql(item: str, metrics: Iterable[str], support: str) -> str:
        fields = ", ".join(
            f"double({metric}) AS {name}"
            for metric, name in zip(metrics, METRIC_TEMPLATES)
        )
        return f"struct({item} AS item, {fields}, {support} AS support)"

    averages = {
        "accuracy": ["NULL", "NULL", "try_divide(sum(correct), sum(support))"],
        "macro avg": [
            f"avg({name}) FILTER (WHERE support + predicted > 0)"
            for name in METRIC_TEMPLATES
        ],
        "weighted avg": [
            f"try_divide(sum(support * {name}), sum(support))"
            for name in METRIC_TEMPLATES
        ],
    }
    summary_rows = ", ".join(
        build_row_sql(f"'{item}'", metrics, "sum(support)")
        for item, metrics in averages.items()
    )
    report_rows = expr(
        f"concat(collect_list({build_row_sql('class_name', METRIC_TEMPLATES, 'support')}), array({summary_rows})) AS lines"
    )
    return (
        class_scores(predictions, keys, weight)
        .groupBy(*keys)
        .agg(report_rows)
        .selectExpr(*keys, "inline(lines)")
    )


def confusion_matrix(
    predictions: DataFrame, keys: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count rows for every pair of true and predicted class, filling missing pairs with zero."""
    n_classes = len(CLASSES)
    return (
        predictions.groupBy(*keys, expr(f"label * {n_classes} + prediction AS cell"))
        .agg(expr(f"sum({weight}) AS n"))
        .groupBy(*keys)
        .agg(expr("map_from_entries(collect_list(struct(cell, n))) AS filled"))
        .selectExpr("*", f"explode(sequence(0L, {n_classes**2 - 1})) AS cell")
        .select(
            *exprs(
                *keys,
                f"cell div {n_classes} AS label",
                f"cell % {n_classes} AS prediction",
            ),
            decode_label("label").alias("label_name"),
            decode_label("prediction").alias("prediction_name"),
            expr("coalesce(filled[cell], 0) AS n"),
        )
    )


def class_ranking_quality(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute one-vs-rest ranking metrics per class, scoring rows by the class's margin over the highest other logit.

    ``roc_auc`` is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    ``average_precision`` is the mean precision using each positive row's margin as an inclusive threshold. Each is
    null when undefined. Both are exact, without sorting an entire evaluation in a single task.
    """
    logits = [f"double(get(logits, {label}))" for label in LABELS]
    margins = (
        f"{logit} - greatest({', '.join(other for other in logits if other != logit)})"
        for logit in logits
    )
    margins_df = predictions.selectExpr(
        *keys,
        "label AS truth",
        f"posexplode(array({', '.join(margins)})) (label, margin)",
    )
    class_keys = [*keys, "label"]
    margin_counts = margins_df.groupBy(*class_keys, "margin").agg(
        *exprs("count_if(truth = label) pos", "count_if(truth != label) neg")
    )
    count_cols = {"pos": "pos", "neg": "neg"}
    cumulative_df = with_running_aggregate(
        margin_counts,
        "sum",
        count_cols,
        groups=class_keys,
        order="margin",
        block=magnitude_block_sql("margin"),
    )
    precision = "(overall_pos - before_pos) / (overall_pos - before_pos + overall_neg - before_neg)"
    agg_exprs = exprs(
        "sum(pos) AS n_positive",
        "sum(neg) AS n_negative",
        "try_divide(sum(pos * (before_neg + neg / 2)), double(sum(pos)) * sum(neg)) AS roc_auc",
        f"try_divide(sum(pos * {precision}), sum(pos)) AS average_precision",
    )
    group_cols = exprs(*keys, "bigint(label) AS label") + [
        decode_label().alias("class_name")
    ]
    return cumulative_df.groupBy(*group_cols).agg(*agg_exprs)


def _aggregate_class_counts(
    predictions: DataFrame, keys: Sequence[str], weight: str, *extra_aggs: str
) -> DataFrame:
    """Return one row per evaluation, with the columns ``support_0``, ``predicted_0``, ``correct_0`` and so on."""
    count_aggs = [
        sum_sql
        for count_name, condition in COUNT_CONDITIONS.items()
        for sum_sql in _format_per_class(
            f"coalesce(sum(if({condition}, {weight}, 0)), 0) AS {count_name}_{{c}}"
        )
    ]
    return predictions.groupBy(*keys).agg(*exprs(*count_aggs, *extra_aggs))
