"""Test inference with saved models and their evaluation metrics."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from lumenfold import schemas
from lumenfold.jobs import scoring as jobs
from lumenfold.operators import evaluation
from lumenfold.plans import scoring as plans
from lumenfold.sources.tables import read_table
from tests.support.rows import (
    assert_same_rows,
    collect_by_key,
    read_json_rows,
    read_table_rows,
)


def test_evaluation_counts_every_label_row(spark, odd, tmp_path, join_mode):
    predictions = collect_by_key(plans.classify_folder(spark, odd), "file_name")
    confusion = Counter(
        (
            schemas.CLASSES.index(row["semantic_bucket"]),
            predictions[f"im{row['photo_id']}.jpg"].prediction,
        )
        for row in read_table_rows(odd, "photo_labels")
        if row["semantic_bucket"] in schemas.CLASSES
        and f"im{row['photo_id']}.jpg" in predictions
    )
    expected = []
    for label, name in enumerate(schemas.CLASSES):
        support, predicted = (
            sum(n for pair, n in confusion.items() if pair[axis] == label)
            for axis in (0, 1)
        )
        correct = confusion[label, label]
        class_metrics = (
            correct / (predicted or 1),
            correct / (support or 1),
            2 * correct / (support + predicted or 1),
        )
        expected.append((label, name, support, predicted, correct, *class_metrics))

    input_dfs = (
        read_table(spark, odd, name)
        for name in ("photo_labels", "class_images", "saved_models")
    )
    assert_same_rows(
        jobs.evaluate_saved_model(spark, *input_dfs, str(tmp_path)).collect(), expected
    )
    matrix = read_json_rows(tmp_path / "confusion_matrix")
    assert len(matrix) == 36
    assert {
        (cell["label"], cell["prediction"]): cell["n"] for cell in matrix if cell["n"]
    } == confusion
    (metrics,) = read_json_rows(tmp_path / "metrics")
    assert metrics["accuracy"] == pytest.approx(
        sum(row[4] for row in expected) / confusion.total()
    )
    assert metrics["weighted_f1"] == pytest.approx(
        sum(row[2] * row[7] for row in expected) / confusion.total()
    )


def test_saved_model_meets_accuracy_threshold_on_decoded_images(spark, medium):
    report = plans.evaluate_saved_model(spark, medium).collect()
    assert (
        sum(row.correct for row in report) / sum(row.support for row in report) > 0.75
    )


def test_evaluation_without_images_still_lists_every_class(spark, empty):
    expected = [
        (label, name, 0, 0, 0, 0.0, 0.0, 0.0)
        for label, name in enumerate(schemas.CLASSES)
    ]
    assert_same_rows(plans.evaluate_saved_model(spark, empty).collect(), expected)


def test_accuracy_and_f1_match_mllib(spark, medium):
    predictions_df = evaluation.filter_valid_scores(
        read_table(spark, medium, "eval_scores")
    )
    metrics = evaluation.accuracy_and_f1(predictions_df, keys=[]).first()
    mllib_df = predictions_df.selectExpr(
        "double(label) AS label", "double(prediction) AS prediction"
    )
    for name, value in (("accuracy", metrics.accuracy), ("f1", metrics.weighted_f1)):
        assert value == pytest.approx(
            MulticlassClassificationEvaluator(metricName=name).evaluate(mllib_df)
        )
