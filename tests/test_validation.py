"""Test checkpoint validation and ranking metrics against a NumPy reference and hand-computed examples."""

import numpy as np
import pytest

from lumenfold import schemas
from lumenfold.jobs.scoring import validate_checkpoints
from lumenfold.operators import evaluation, validation
from lumenfold.plans import scoring as plans
from lumenfold.sources.tables import read_tables
from tests.support.rows import assert_same_rows, collect_by_key, read_table_rows

TABLES = ("photo_labels", "photo_features", "saved_models")


def reference_metrics(data_dir, batch_size):
    vectors = {
        row["photo_id"]: np.array(row["features"] or [], float)
        for row in read_table_rows(data_dir, "photo_features")
    }
    vectors = {
        key: vector
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }
    rows = sorted(
        read_table_rows(data_dir, "photo_labels"), key=lambda row: row["label_id"]
    )
    rows = [
        row
        for row in rows
        if row["semantic_bucket"] in schemas.CLASSES and row["photo_id"] in vectors
    ]
    labels = np.array([schemas.CLASSES.index(row["semantic_bucket"]) for row in rows])
    features = np.array([vectors[row["photo_id"]] for row in rows])
    weights = 1 / np.bincount(labels)[labels]
    batches = np.split(np.arange(len(rows)), range(batch_size, len(rows), batch_size))
    for model in read_table_rows(data_dir, "saved_models"):
        hidden = np.maximum(
            features @ np.reshape(model["hidden_weight"], (512, 64)).T
            + model["hidden_bias"],
            0,
        )
        logits = (
            hidden @ np.reshape(model["out_weight"], (6, 512)).T + model["out_bias"]
        )
        losses, predictions = np.logaddexp.reduce(logits, axis=1) - logits[
            range(len(rows)), labels
        ], logits.argmax(axis=1)
        loss = sum(
            len(batch) * np.average(losses[batch], weights=weights[batch])
            for batch in batches
        ) / len(rows)
        f1 = {
            c: 2
            * sum(predictions[labels == c] == c)
            / (sum(labels == c) + sum(predictions == c))
            for c in set(labels)
        }
        metrics = map(
            float,
            (
                loss,
                np.mean(predictions == labels),
                np.mean([f1[label] for label in labels]),
            ),
        )
        yield model["model_id"], model["epoch"], len(rows), len(batches), *metrics


@pytest.mark.parametrize("tables", ["large", "odd"])
def test_validates_every_checkpoint_in_batches_over_full_dataset(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = list(reference_metrics(data_dir, 32))
    best = min(expected, key=lambda row: (-row[-1], row[1], row[0]))
    assert_same_rows(
        plans.validate_checkpoints(spark, data_dir).collect(),
        [(*row, row == best) for row in expected],
    )


def test_ties_resolve_to_earliest_epoch_regardless_of_head_grouping(
    spark, small, monkeypatch, no_broadcast
):
    monkeypatch.setattr(validation, "HEADS_PER_JOB", 2)
    labels_df, features_df, models_df = read_tables(spark, small, *TABLES)
    model_id, _, *metrics = next(reference_metrics(small, 5))
    id_epoch_expr = "inline(array((1L, 9L), (2L, 7L), (3L, 7L))) AS (model_id, epoch)"
    tied_models_df = models_df.filter(f"model_id = {model_id}").selectExpr(
        "* EXCEPT (model_id, epoch)", id_epoch_expr
    )
    expected = [
        (1, 9, *metrics, False),
        (2, 7, *metrics, True),
        (3, 7, *metrics, False),
    ]
    assert_same_rows(
        validate_checkpoints(
            spark, labels_df, features_df, tied_models_df, 5
        ).collect(),
        expected,
    )


def test_empty_dataset_and_missing_checkpoints(spark, empty, tmp_path):
    assert {row[2:] for row in plans.validate_checkpoints(spark, empty).collect()} == {
        (0, 0, None, None, None, False)
    }
    labels_df, features_df, models_df = read_tables(spark, empty, *TABLES)
    for source in (models_df.limit(0), str(tmp_path)):
        with pytest.raises(
            (ValueError, FileNotFoundError), match="no checkpoint exists"
        ):
            validate_checkpoints(spark, labels_df, features_df, source)


def test_roc_auc_counts_ties_as_half(spark):
    margins = [(0, 3000.0), (1, 2.0), (0, 2.0), (0, 0.0), (1, -0.0), (1, -1.0)]
    rows = [(label, [margin] + [0.0] * 5) for label, margin in margins]
    scores_df = spark.createDataFrame(rows, "label long, logits array<float>")
    metrics_by_label = collect_by_key(
        evaluation.class_ranking_quality(scores_df), "label"
    )
    assert metrics_by_label[0][2:] == pytest.approx(
        (3, 3, (3 + 2.5 + 1.5) / 9, (1 + 2 / 3 + 3 / 5) / 3)
    )
    assert metrics_by_label[5] == (5, "food", 0, 6, None, None)
    assert collect_by_key(
        evaluation.class_ranking_quality(scores_df.filter("label = 0")), "label"
    )[0][2:] == (3, 0, None, 1.0)
