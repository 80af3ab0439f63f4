"""A toxicity classifier trained by weak supervision.

1. Labeling functions (LFs), based on lexicons and patterns, vote on every document. Hand labels, if available, are
   used to learn additional lexicons of terms that indicate toxicity, in any language. Further lexicons are built
   from the terms that co-occur with all of those.
2. A generative label model estimates the accuracies and correlations of the LFs from their votes on all documents.
   It converts the votes on a document into the probability that it is toxic.
3. A logistic regression is trained on these soft labels, with count and density features for each term and pattern.
   Stems shared by several terms are also features, so the model generalizes to rarer inflections. The regression is
   then refitted with all hashed word and character n-grams that explain its residuals, such as contexts in which a
   lexicon term is harmless.

A document's score depends only on its text.
"""

import dataclasses
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    length,
    xxhash64,
)

from lumenfold.functions.sql import exprs
from lumenfold.llm.arrays import (
    to_list_array,
    group_rows,
    lengths_to_segment_ids,
    sum_by_key,
)
from lumenfold.llm.cues import (
    CueCounts,
    LabelingFunctions,
    count_cues,
    iter_term_forms,
    find_shared_stems,
)
from lumenfold.llm.label_model import LabelModel, fit_label_model
from lumenfold.llm.ngram_features import select_informative_ngrams
from lumenfold.llm.staging import ScratchSpace
from lumenfold.llm.text import (
    tokenize_without_punctuation,
    map_text_batches,
    map_text_column,
)

TOXICITY_THRESHOLD = 0.5
MAX_LABELING_FUNCTIONS = 20
N_LEARNED_LEXICONS = 3
# Multiplier applied to an example's weight each time a selected term covers it.
COVERED_WEIGHT_DECAY = 0.75
# Prior regression weights: one configured cue, or two learned cues, is enough to classify a text as toxic.
# The weights are multiples of the log odds that a text without cues is non-toxic.
GIVEN_WEIGHT, LEARNT_WEIGHT = 1.3, 0.6
NEWTON_STEPS = 40
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_examples`` caps the hand-labeled and weakly labeled samples separately.

    Lexicons and the regression are fitted on these samples; the label model uses the votes on all documents. There is
    no limit on the number of learned terms, but each must have a precision of at least ``min_precision``.
    """

    voters: LabelingFunctions = LabelingFunctions()
    max_examples: int = 20_000
    min_precision: float = 0.6
    ridge: float = 0.2

    def __post_init__(self):
        if len(self.voters.names) + 2 * N_LEARNED_LEXICONS > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"at most {MAX_LABELING_FUNCTIONS} voters are possible, which bounds the patterns of votes"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier's ``terms``, ``ngrams`` and ``weights``, plus the LFs and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    terms: Sequence[str]
    ngrams: Sequence[int]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        hits = count_cues(
            texts, self.terms, list(self.voters.patterns.values()), self.ngrams
        )
        rows, columns, values = _build_sparse_features(
            hits, len(self.terms) + len(self.voters.patterns)
        )
        return _sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))


def fit(
    documents: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on ``doc_id, text``, with optional ``labels`` (``doc_id, toxic``) for any subset of the documents.

    Labels containing a null or a value other than 0 or 1 are ignored; multiple labels for one id are averaged. If
    there are no documents, the model falls back to the terms and patterns of the labeling functions.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    if labels is None:
        labels = spark.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    with ScratchSpace(spark, "toxicity") as scratch:
        examples = _sample_examples(documents, labels, settings.max_examples, scratch)
        labeled = examples.filter("toxic IS NOT NULL")
        lfs = _add_lexicons(
            settings.voters, "learnt", _select_toxic_terms(labeled, settings)
        )
        pseudo_labeled = _fill_weak_labels(
            examples, lfs, lambda votes: 1.0 - votes[:, -1]
        )
        lfs = _add_lexicons(
            lfs,
            "associated",
            _select_toxic_terms(scratch.stage(pseudo_labeled), settings),
        )
        label_model = _fit_label_model(documents, labeled, lfs)
        weakly_labeled = scratch.stage(
            _fill_weak_labels(examples, lfs, label_model.posterior)
        )
        base_model = _fit_classifier(weakly_labeled, lfs, label_model, (), settings)
        residuals = weakly_labeled.withColumn(
            "error", col("toxic") - _score_column(weakly_labeled, base_model)
        )
        n_bytes = examples.selectExpr("sum(octet_length(text))").first()[0] or 1
        ngrams = select_informative_ngrams(
            scratch.stage(residuals), 2 * math.log(n_bytes)
        )
        return (
            _fit_classifier(weakly_labeled, lfs, label_model, ngrams, settings)
            if len(ngrams)
            else base_model
        )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, and a ``predicted`` label that is 1 if the score is at least 0.5.

    Texts are never truncated, and null is treated as an empty text.
    """
    scored = documents.withColumn("score", _score_column(documents, model))
    return scored.withColumn(
        "predicted", (scored.score >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, preserving all columns."""
    return documents.filter(_score_column(documents, model) < TOXICITY_THRESHOLD)


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return map_text_column(
        documents, lambda texts: pa.array(model.scores(texts)), "double"
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, limit: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-sample up to ``limit`` labeled and ``limit`` unlabeled rows as ``text, toxic``, deduplicated by text."""
    mean_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("avg(int(toxic)) AS toxic"))
    )
    keyed = documents.withColumn("row_key", xxhash64("doc_id", "text"))
    keys = scratch.stage(
        keyed.select("doc_id", "row_key")
        .distinct()
        .join(mean_labels, "doc_id", "left")
        .drop("doc_id")
    )

    def sample_by_hash(rows: DataFrame) -> DataFrame:
        # Pre-filter by hash range so that the final top-k task receives only a few rows from each upstream task.
        fraction = (2 * limit + 100) / max(rows.count(), 1)
        return (
            rows.filter(f"row_key / {2**64}D + 0.5 <= {fraction}D")
            .orderBy("row_key")
            .limit(limit)
        )

    sampled = sample_by_hash(keys.filter("toxic IS NOT NULL")).union(
        sample_by_hash(keys.filter("toxic IS NULL"))
    )
    return scratch.stage(
        keyed.join(broadcast(sampled), "row_key")
        .groupBy("text")
        .agg(avg("toxic").alias("toxic"))
    )


def _add_lexicons(
    lfs: LabelingFunctions, prefix: str, terms: Sequence[str]
) -> LabelingFunctions:
    """Distribute the terms round-robin across new lexicons and add them to the labeling functions."""
    lexicons = {
        f"{prefix}_{i}": terms[i::N_LEARNED_LEXICONS]
        for i in range(min(N_LEARNED_LEXICONS, len(terms)))
    }
    return dataclasses.replace(lfs, lexicons={**lfs.lexicons, **lexicons})


def _fill_weak_labels(
    examples: DataFrame,
    lfs: LabelingFunctions,
    label_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Fill in missing ``toxic`` labels by applying ``label_fn`` to each example's votes."""
    weak_label = map_text_column(
        examples, lambda texts: pa.array(label_fn(lfs.votes(texts))), "double"
    )
    return examples.withColumn("toxic", coalesce("toxic", weak_label))


def _fit_label_model(
    documents: DataFrame, labeled: DataFrame, lfs: LabelingFunctions
) -> LabelModel:
    bits = 1 << np.arange(len(lfs.names))
    rows = documents.selectExpr("text", "double(NULL) AS toxic").unionByName(labeled)
    with_votes = rows.withColumn(
        "votes",
        map_text_column(rows, lambda texts: pa.array(lfs.votes(texts) @ bits), "long"),
    )
    aggregates = exprs(
        "count_if(toxic IS NULL)",
        "coalesce(sum(1 - toxic), 0)",
        "coalesce(sum(toxic), 0)",
    )
    vote_counts = (
        with_votes.groupBy("votes").agg(*aggregates).toArrow().sort_by("votes")
    )
    bitmasks, counts, *label_counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    votes = (bitmasks[:, None] & bits > 0).astype(np.int64)
    return fit_label_model(votes, counts, 1.0 - votes[:, -1], np.stack(label_counts))


def _fit_classifier(
    examples: DataFrame,
    lfs: LabelingFunctions,
    label_model: LabelModel,
    ngrams: Sequence[int],
    settings: ToxicitySettings,
) -> ToxicityModel:
    stems = find_shared_stems(
        [term for term in lfs.terms if term not in settings.voters.terms]
    )
    terms = [*lfs.terms, *stems]
    hits, targets = _collect_hits(examples, terms, list(lfs.patterns.values()), ngrams)
    term_priors = np.where(
        np.isin(lfs.terms, settings.voters.terms), GIVEN_WEIGHT, LEARNT_WEIGHT
    )
    cue_priors = np.concatenate(
        [term_priors, np.zeros(len(stems)), np.full(len(lfs.patterns), GIVEN_WEIGHT)]
    )
    prior = np.append(
        _compute_prior_weights(hits, targets, cue_priors), np.zeros(len(ngrams))
    )
    prefixes = tuple(stem.removesuffix("*") for stem in stems)
    inflection_ids = [
        cue_id for cue_id, term in enumerate(lfs.terms) if term.startswith(prefixes)
    ]
    hits, targets = _augment_with_stems(
        hits, targets, range(len(lfs.terms), len(terms)), inflection_ids
    )
    weights = _fit_logistic_regression(
        *_build_sparse_features(hits, len(cue_priors)), targets, prior, settings.ridge
    )
    return ToxicityModel(lfs, label_model, terms, ngrams, weights)


def _augment_with_stems(
    hits: CueCounts,
    targets: np.ndarray,
    stem_ids: Sequence[int],
    inflection_ids: Sequence[int],
) -> tuple[CueCounts, np.ndarray]:
    """Append a copy of each example that contains a stem, with the known inflections masked out.

    The terms were learned from these examples, so they would otherwise fully explain them and leave no training
    signal for the stems.
    """
    stem_rows = np.unique(hits.texts[np.isin(hits.cues, stem_ids)])
    copy_mask = np.isin(hits.texts, stem_rows) & ~np.isin(hits.cues, inflection_ids)
    new_rows = len(targets) + np.searchsorted(stem_rows, hits.texts[copy_mask])
    copies = CueCounts(
        new_rows,
        hits.cues[copy_mask],
        hits.counts[copy_mask],
        hits.n_words[stem_rows],
        hits.n_marked[stem_rows],
    )
    return CueCounts(*map(np.append, hits, copies)), np.append(
        targets, targets[stem_rows]
    )


def _select_toxic_terms(examples: DataFrame, settings: ToxicitySettings) -> list[str]:
    """Greedily select terms that indicate toxicity, in descending order of gain.

    Each selected term down-weights the examples it covers and excludes terms with too little support outside them,
    such as the rare words of a heavily duplicated text. Selection stops once the best gain could be due to chance,
    given the number of terms.
    """
    counts = map_text_batches(
        examples, _count_terms, "term string, n_toxic double, n_texts long"
    )
    totals = counts.groupBy("term").agg(
        *exprs("round(sum(n_toxic), 6) AS n_toxic", "sum(n_texts) AS n_texts")
    )
    stats = examples.selectExpr(
        f"sum(octet_length(text)) / {BYTES_PER_WORD}",
        "round(sum(toxic), 6)",
        "count(*)",
    )
    n_words, n_toxic, n_texts = (value or 0 for value in stats.first())
    min_gain = math.log(n_words + 2) / -math.log((n_toxic + 1) / (n_texts + 2)) / 2
    # Gains never increase during selection, so terms that start below the threshold can be pruned up front.
    candidates = totals.filter(f"n_toxic >= {settings.min_precision} * (n_texts + 1)")
    candidates = candidates.filter(2 * col("n_toxic") - col("n_texts") >= min_gain)
    # Break ties by specificity: whole words before stems, longer stems before shorter ones.
    ranked = candidates.orderBy(
        desc("n_toxic"), col("term").endswith("*"), desc(length("term")), "term"
    )
    terms = [row.term for row in ranked.select("term").collect()]
    if not terms:
        return []
    hits, targets = _collect_hits(examples, terms, [])
    example_weights, selected = targets.copy(), []
    penalties = np.bincount(hits.cues, 1 - targets[hits.texts], len(terms))
    while True:
        gains = (
            np.bincount(hits.cues, example_weights[hits.texts], len(terms)) - penalties
        )
        best = int(gains.round(6).argmax())
        if gains[best] < min_gain:
            return selected
        selected.append(terms[best])
        covered = np.bincount(hits.texts[hits.cues == best], minlength=len(targets)) > 0
        example_weights[covered] *= COVERED_WEIGHT_DECAY
        penalties[
            np.bincount(hits.cues, (targets * ~covered)[hits.texts], len(terms)) <= 1
        ] = np.inf


def _count_terms(rows: pa.RecordBatch) -> dict:
    """Return each term's document frequency in a batch and the sum of ``toxic`` over those documents."""
    words = tokenize_without_punctuation(rows["text"])
    targets = rows["toxic"].to_numpy()
    encoded = words.values.dictionary_encode()
    (text_ids, word_ids), _ = sum_by_key(
        [lengths_to_segment_ids(words.counts), encoded.indices.to_numpy()], []
    )
    terms, n_toxic, n_texts = [], [], []
    for suffix, vocab_indices, forms in iter_term_forms(encoded.dictionary):
        forms = forms.dictionary_encode()
        word_to_term = np.full(len(encoded.dictionary), -1)
        word_to_term[vocab_indices] = forms.indices.to_numpy()
        has_term = word_to_term[word_ids] >= 0
        term_text_ids = text_ids[has_term]
        term_ids = word_to_term[word_ids[has_term]]
        distinct, _ = group_rows([term_text_ids, term_ids])
        terms.append(pc.binary_join_element_wise(forms.dictionary, suffix, ""))
        n_toxic.append(
            np.bincount(term_ids[distinct], targets[term_text_ids[distinct]])
        )
        n_texts.append(np.bincount(term_ids[distinct]))
    return {
        "term": pa.concat_arrays(terms),
        "n_toxic": np.concatenate(n_toxic),
        "n_texts": np.concatenate(n_texts),
    }


def _collect_hits(
    examples: DataFrame,
    terms: Sequence[str],
    patterns: Sequence[str],
    ngrams: Sequence[int] = (),
) -> tuple[CueCounts, np.ndarray]:
    """Collect a sample's cue counts and targets to the driver, with at most one count per example and cue."""

    def featurize(rows: pa.RecordBatch) -> dict:
        hits = count_cues(rows["text"], terms, patterns, ngrams)
        offsets = np.searchsorted(hits.texts, np.arange(len(rows) + 1))
        list_columns = {
            "cues": to_list_array(hits.cues, offsets),
            "counts": to_list_array(hits.counts, offsets),
        }
        return {
            "key": rows["key"],
            "toxic": rows["toxic"],
            "n_words": hits.n_words,
            "n_marked": hits.n_marked,
            **list_columns,
        }

    schema = "key long, toxic double, n_words long, n_marked long, cues array<long>, counts array<long>"
    sample = (
        map_text_batches(
            examples.withColumn("key", xxhash64("text")), featurize, schema
        )
        .toArrow()
        .sort_by("key")
    )
    cues, counts = (sample[name].combine_chunks() for name in ("cues", "counts"))
    text_ids = lengths_to_segment_ids(cues.value_lengths().to_numpy())
    columns = cues.flatten(), counts.flatten(), sample["n_words"], sample["n_marked"]
    return (
        CueCounts(text_ids, *(column.to_numpy() for column in columns)),
        sample["toxic"].to_numpy(),
    )


def _build_sparse_features(
    hits: CueCounts, n_cues: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse feature matrix in COO format: row indices, column indices and values.

    The features are an intercept, the log-scaled count of each term and pattern, and the density of each term,
    pattern and n-gram.
    """
    all_rows = np.arange(len(hits.n_words))
    is_cue = hits.cues < n_cues
    densities = np.sqrt(100 * hits.counts / np.maximum(hits.n_words[hits.texts], 100))
    return (
        np.concatenate([all_rows, hits.texts[is_cue], hits.texts]),
        np.concatenate(
            [np.zeros_like(all_rows), 1 + hits.cues[is_cue], 1 + n_cues + hits.cues]
        ),
        np.concatenate(
            [np.ones(len(all_rows)), np.log2(1 + hits.counts[is_cue]), densities]
        ),
    )


def _compute_prior_weights(
    hits: CueCounts, targets: np.ndarray, cue_priors: np.ndarray
) -> np.ndarray:
    targets_without_cues = np.delete(
        targets, hits.texts[np.isin(hits.cues, np.flatnonzero(cue_priors))]
    )
    log_odds = math.log(
        (len(targets_without_cues) + 20) / (targets_without_cues.sum() + 1)
    )
    return log_odds * np.concatenate([[-1], cue_priors, np.zeros(len(cue_priors))])


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit to soft targets by coordinate descent with clipped Newton steps, L2-regularized toward ``prior``."""
    weights = prior.copy()
    logits = np.bincount(rows, values * weights[columns], len(targets)).astype(
        np.float64
    )
    order = np.argsort(columns, kind="stable")
    by_column = np.split(
        order, np.searchsorted(columns[order], np.arange(1, len(weights)))
    )
    active_features = [
        (column, rows[entries], values[entries])
        for column, entries in enumerate(by_column)
        if len(entries)
    ]
    for _ in range(NEWTON_STEPS):
        for column, row_ids, inputs in reversed(active_features):
            predicted = _sigmoid(logits[row_ids])
            gradient = inputs @ (predicted - targets[row_ids]) + ridge * (
                weights[column] - prior[column]
            )
            step = np.clip(
                -gradient / (inputs**2 @ (predicted * (1 - predicted)) + ridge),
                -0.5,
                0.5,
            )
            weights[column] += step
            logits[row_ids] += step * inputs
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
