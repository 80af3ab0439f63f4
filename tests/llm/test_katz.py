import collections
import functools
import math
import random
import zlib

import pytest
from pyspark.sql.functions import col

from lumenfold.llm import katz, queries
from tests.llm import corpus
from tests.support.rows import assert_same_rows, collect_by_key, read_table_rows

START, END = "<start> ", "<end> "


class ReferenceKatzModel:
    """Dictionary-based reference Katz backoff model. Backoff weights are computed directly from their definition."""

    def __init__(self, texts, order, k=5):
        self.order = order
        self.followers = collections.defaultdict(collections.Counter)
        self.ratios = {}
        for history, word in (pair for text in texts for pair in self.events(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][word] += 1
        for history_len in range(order):
            n = collections.Counter(
                c
                for h, counts in self.followers.items()
                if len(h) == history_len
                for c in counts.values()
            )
            for r in range(1, k + 1):
                if n[r] and (correction := (k + 1) * n[k + 1] / max(n[1], 1e-9)) < 1:
                    ratio = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (
                        1 - correction
                    )
                    self.ratios[history_len, r] = (
                        round(ratio * r * katz.FIXED_POINT_SCALE)
                        / (r * katz.FIXED_POINT_SCALE)
                        if 0 < ratio < 1
                        else 1
                    )
        self.kept, self.alpha = functools.cache(self.kept), functools.cache(self.alpha)

    def events(self, text):
        tokens = [START, *corpus.split_words(text), END]
        return [
            (tuple(tokens[max(i - self.order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def kept(self, history):
        counts = self.followers[history]
        ratios = {
            word: self.ratios.get((len(history), count), 1)
            for word, count in counts.items()
        }
        total = counts.total() + all(ratio == 1 for ratio in ratios.values())
        return {word: ratios[word] * count / total for word, count in counts.items()}

    def alpha(self, history):
        discounted_probs = self.kept(history)
        return (1 - sum(discounted_probs.values())) / (
            1 - sum(self.probability(history[1:], word) for word in discounted_probs)
        )

    def probability(self, history, word):
        if word in self.kept(history):
            return self.kept(history)[word]
        return (
            self.alpha(history) * self.probability(history[1:], word)
            if history
            else 1 - sum(self.kept(()).values())
        )

    def row(self, doc_id, text):
        events = self.events(text)
        counts = self.followers[()]
        denominator = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[word] + 0.5) / denominator) for _, word in events
        )
        score = sum(math.log10(self.probability(*event)) for event in events)
        return (
            doc_id,
            len(events),
            sum(word in counts for _, word in events),
            base_score,
            score,
        )


def random_skewed_text(rng, n_words):
    return " ".join(
        "the" if rng.random() < 0.33 else f"w{int(1 / rng.random() ** 1.6)}"
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    return corpus.with_edge_case_rows(
        [random_skewed_text(rng, size) for size in [*range(100), 3_000]]
        + ["always so"] * 9
    )


@pytest.fixture(scope="module")
def training(rows):
    return [row for i, row in enumerate(rows) if i % 4 != 1]


@pytest.fixture(scope="module")
def trigrams(spark, training):
    return katz.fit(corpus.documents(spark, training), sizing=corpus.TINY_SIZING)


def assert_matches_reference(scores_df, order, training, rows):
    reference_model = ReferenceKatzModel([text for _, text in training], order)
    assert_same_rows(
        scores_df.drop("n_by_order").collect(),
        [reference_model.row(*row) for row in rows],
        1e-8,
    )


def test_reloaded_sharded_model_matches_reference(spark, trigrams, training, rows):
    assert trigrams.n_shards[-1] > corpus.TINY_SIZING.fan_out
    assert all(
        discounted_counts[1] < katz.FIXED_POINT_SCALE
        for discounted_counts in trigrams.discounted
    )
    reloaded_model = katz.KatzModel.load(spark, trigrams.location)
    scores_df = katz.score(
        corpus.documents(spark, rows), reloaded_model, sizing=corpus.TINY_SIZING
    )
    assert_matches_reference(scores_df, 3, training, rows)


@pytest.mark.parametrize("order", [1, 4])
def test_fit_and_score_matches_reference(spark, rows, order):
    _, scores_df = katz.fit_and_score(
        corpus.documents(spark, rows), col("doc_id") > 30, order
    )
    assert_matches_reference(
        scores_df, order, [row for row in rows if (row[0] or 0) > 30], rows
    )


def test_scores_long_text_without_truncation(spark, trigrams, training):
    rows = [(1, random_skewed_text(random.Random(9), 100_000))]
    assert_matches_reference(
        katz.score(corpus.documents(spark, rows), trigrams), 3, training, rows
    )


def test_conditional_probabilities_sum_to_one(spark, trigrams, training):
    words = [
        "",
        "never-seen",
        *{word for _, text in training for word in corpus.split_words(text)},
    ]
    histories = [
        "",
        "the",
        "the the",
        "w1 the",
        "always",
        "always so",
        "never-seen the",
        "the never-seen",
    ]
    probe_rows = [
        (i, f"{history} {word}")
        for i, history in enumerate(histories)
        for word in words
    ]
    totals = [0] * len(histories)
    for row in katz.score(
        corpus.documents(spark, probe_rows), trigrams, per_token=True
    ).collect():
        totals[row.doc_id] += 10 ** row.token_scores[len(histories[row.doc_id].split())]
    assert totals == pytest.approx([1] * len(histories), abs=1e-12)


def test_good_turing_reserved_mass_equals_singleton_count():
    count_of_counts = [0, 10_000, 3_000, 1_500, 900, 600, 430]
    discounted_counts = katz.good_turing_counts(count_of_counts, 5)
    reserved_mass = sum(
        n * (count - scaled / katz.FIXED_POINT_SCALE)
        for count, (n, scaled) in enumerate(zip(count_of_counts, discounted_counts))
    )
    assert reserved_mass == pytest.approx(10_000, abs=0.2)
    assert katz.good_turing_counts([0, 0, 5, 0], 2) == [
        0,
        katz.FIXED_POINT_SCALE,
        2 * katz.FIXED_POINT_SCALE,
    ]


def test_query_counts_tokens_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium
):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(medium, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    token_counts = {
        doc_id: len(corpus.split_words(text)) + 1 for doc_id, text in texts.items()
    }
    scores = collect_by_key(queries.language_model_scores(spark, medium), "doc_id")
    assert {doc_id: row.n_tokens for doc_id, row in scores.items()} == token_counts
    assert {doc_id for doc_id, row in scores.items() if row.held_out} == held_out
    assert {row.train_tokens for row in scores.values()} == {
        sum(token_counts[doc_id] for doc_id in texts.keys() - held_out)
    }
    assert (
        sum(scores[doc_id].score - scores[doc_id].base_score for doc_id in held_out) > 0
    )


def test_empty_tables(spark):
    model = katz.fit(corpus.documents(spark, []), order=2)
    assert katz.score(corpus.documents(spark, []), model).collect() == []
    assert katz.score(corpus.documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0, [0, 0])
    ]
