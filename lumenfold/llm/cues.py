"""Lexicons and regex patterns that indicate abusive language, and functions to count matches in batches of texts.

A *term* is either a lowercase word or a stem, which is a word prefix followed by ``*``.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lumenfold.llm.arrays import sum_by_key
from lumenfold.llm.ngram_features import extract_ngram_hashes
from lumenfold.llm.text import tokenize_without_punctuation

STEM_LENGTHS = (4, 5, 6, 7)

# Abusive English terms, by category.
LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass halfwit idiot* imbecil* moron* nitwit* stupid*".split(),
    "contempt": "clown clowns creep freak jerk loser losers pathetic useless worthless".split(),
    "disgust": "degenerate disgusting filth parasites scum scumbag subhuman trash vermin vile".split(),
    "profanity": "asshole* bastard* bitch* bullshit dickhead fuck* motherfucker shit shitty wanker*".split(),
}
# RE2 patterns for abuse that single-word lookups cannot detect.
REGEX_PATTERNS = {
    "threat": r"(?i)\b(?:(?:i will|i'll|gonna) (?:kill|hurt|beat|destroy) you|kill yourself|hope you die|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut (?:up|your mouth)|go to hell|nobody (?:likes|wants) you|you suck|screw you)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#1!]t\b|b[*#1!]tch|a[$*]{2}hole|[1!]d[1i!][o0]t)",
}
# RE2 patterns for an aggressive tone. These are weak signals because they also match non-toxic texts.
WEAK_SIGNAL_PATTERNS = {
    "shouting": r"(?:[A-Z]{3,}[ !?,.]+){4}",
    "exclaiming": r"[!?]{3}",
    "accusing": r"(?i)\byou(?:'re| are) (?:so|such)\b",
}


class CueCounts(NamedTuple):
    """A sparse text-by-cue count matrix in COO format, plus each text's total and term-matching word counts."""

    texts: np.ndarray
    cues: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray
    n_marked: np.ndarray


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon, pattern and hint, which votes toxic on a match and abstains otherwise.

    Two more functions are derived from these: ``insistence`` votes toxic if more than one word of a text matches the
    lexicons, and ``silence`` votes non-toxic if no lexicon or pattern matches.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=REGEX_PATTERNS.copy)
    hints: Mapping[str, str] = field(default_factory=WEAK_SIGNAL_PATTERNS.copy)

    def __post_init__(self):
        if any(
            term.endswith("*") and len(term) - 1 not in STEM_LENGTHS
            for term in self.terms
        ):
            raise ValueError(
                f"a stem must have {STEM_LENGTHS[0]} to {STEM_LENGTHS[-1]} letters"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns, *self.hints, "insistence", "silence"]

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a binary matrix with one row per text and a 1 for each labeling function that fires."""
        terms = self.terms
        patterns = [*self.patterns.values(), *self.hints.values()]
        matches = count_cues(texts, terms, patterns)
        lexicon_cue_ids = [
            np.searchsorted(terms, lexicon) for lexicon in self.lexicons.values()
        ]
        votes = np.zeros((len(texts), len(self.names)), np.int64)
        for lf_index, cue_ids in enumerate(
            [*lexicon_cue_ids, *range(len(terms), len(terms) + len(patterns))]
        ):
            votes[matches.texts[np.isin(matches.cues, cue_ids)], lf_index] = 1
        votes[:, -2] = matches.n_marked > 1
        votes[:, -1] = ~votes[:, : len(self.lexicons) + len(self.patterns)].any(axis=1)
        return votes


def iter_term_forms(words: pa.Array) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Yield ``(term suffix, word indices, forms without the suffix)`` for whole words, then for each stem length."""
    yield "", np.arange(len(words)), words
    lengths = pc.utf8_length(words).to_numpy()
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(lengths >= length)
        yield "*", word_indices, pc.utf8_slice_codeunits(
            words.take(word_indices), 0, length
        )


def find_shared_stems(terms: Sequence[str]) -> list[str]:
    """Return the longest common stem of each group of terms sharing a prefix, excluding stems already in ``terms``."""
    words_by_stem = defaultdict(set)
    for word in (term.removesuffix("*") for term in terms):
        for length in STEM_LENGTHS:
            if len(word) >= length:
                words_by_stem[word[:length]].add(word)
    longest_stems = {
        frozenset(words_by_stem[stem]): f"{stem}*"
        for stem in sorted(words_by_stem)
        if len(words_by_stem[stem]) > 1
    }
    return sorted({*longest_stems.values()} - {*terms})


def count_cues(
    texts: pa.Array,
    terms: Sequence[str],
    patterns: Sequence[str],
    ngrams: Sequence[int] = (),
) -> CueCounts:
    """Cues are numbered terms first, then patterns, then sorted hashes of n-grams. Only terms count more than once."""
    words = tokenize_without_punctuation(texts)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_ids = []
    cue_ids = []
    is_matched = np.zeros(len(codes), bool)
    for suffix, vocab_indices, forms in iter_term_forms(encoded.dictionary):
        term_forms = pa.array(
            [
                term.removesuffix(suffix) if term.endswith(suffix) else None
                for term in terms
            ],
            pa.string(),
        )
        code_to_cue = np.full(len(encoded.dictionary), -1, np.int32)
        code_to_cue[vocab_indices] = (
            pc.index_in(forms, term_forms).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero((code_to_cue >= 0)[codes])
        is_matched[positions] = True
        text_ids.append(np.searchsorted(words.offsets, positions, "right") - 1)
        cue_ids.append(code_to_cue[codes[positions]])
    for cue_id, pattern in enumerate(patterns, len(terms)):
        text_ids.append(
            np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))
        )
        cue_ids.append(np.full(len(text_ids[-1]), cue_id))
    if len(ngrams):
        ngram_text_ids, hashes = extract_ngram_hashes(words, ngrams)
        text_ids.append(ngram_text_ids)
        cue_ids.append(len(terms) + len(patterns) + np.searchsorted(ngrams, hashes))
    pairs = [np.concatenate(text_ids), np.concatenate(cue_ids, dtype=np.int64)]
    pairs, (counts,) = sum_by_key(pairs, [np.ones_like(pairs[0])])
    return CueCounts(
        *pairs,
        counts,
        words.counts,
        np.diff(np.searchsorted(np.flatnonzero(is_matched), words.offsets)),
    )
