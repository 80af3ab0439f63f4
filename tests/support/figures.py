"""Metrics computed from the output rows of a training run."""

from collections import Counter, defaultdict

import numpy as np


def majority_class_share(rows, split):
    label_counts = Counter(row.label for row in rows if row.split == split)
    return max(label_counts.values()) / label_counts.total()


def accuracy_gain_over_baseline(rows):
    accuracy = np.mean(
        [row.prediction == row.label for row in rows if row.split == "test"]
    )
    return accuracy - majority_class_share(rows, "test")


def mean_test_batch_loss(rows, batch_size=32):
    """Average the test batches' class-weighted mean losses, weighted by batch size. Only the last may be partial."""
    train_counts = Counter(row.label for row in rows if row.split == "train")
    batches = defaultdict(list)
    assert all((row.split == "test") == (row.test_batch is not None) for row in rows)
    for row in (row for row in rows if row.split == "test"):
        loss = np.logaddexp.reduce(row.logits) - row.logits[row.label]
        batches[row.test_batch].append((loss, 1 / max(train_counts[row.label], 1)))
    sizes = [len(batches[batch_no]) for batch_no in range(len(batches))]
    assert set(sizes[:-1]) <= {batch_size} and 0 < sizes[-1] <= batch_size
    means = [
        np.average(losses, weights=weights)
        for losses, weights in (zip(*batches[n]) for n in sorted(batches))
    ]
    return np.average(means, weights=sizes)
