"""Scores documents for toxicity based on abusive terms, including obfuscated spellings.

The lexicon is learned from labeled documents, so it covers the languages in the training data.
Words are matched against it with Levenshtein automata. The context window around each hit indicates
whether it is quoted or reported (not abusive) or directed at the reader (abusive). A logistic
regression model weights each document's hits by edit distance and by these context scores.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    count_if,
    greatest,
    left,
    length,
    lit,
    log,
    try_divide,
)

from starmart.llm.batches import (
    TokenizedTexts,
    is_in_word_list,
    concat_ranges,
    splitmix64,
    iter_text_slices,
)
from starmart.llm.lexicon import NO_MATCH, Lexicon
from starmart.llm.networks import (
    collect_features,
    fit_logistic,
    apply_text_scorer,
    sigmoid,
)
from starmart.llm.rows import text_or_empty
from starmart.llm.saving import load_arrays, save_arrays
from starmart.llm.training import sample_training_examples
from starmart.runtime.scratch import materialized

CONTEXT_WORDS = 12
CUE_WORDS = 4

# Context windows are processed in batches of this size, since a text may have very many hits.
_HIT_BATCH_SIZE = 50_000

# English cue words indicating that a term is being reported, or is addressed to someone.
REPORTING_CUES = (
    "said says wrote writes called calling shouted yelled replied quoted quote word words term "
    "phrase slur insult means"
).split()
ADDRESSING_CUES = "you your yours yourself youre ur".split()

_QUOTES = "\"'“”„‘’«»"
_OUTER_PUNCTUATION = _QUOTES + "!#$%&()*,-./:;<>?[]_{|}~¡¿…"
_LEETSPEAK_MAP = dict(zip("01!34@5$7", "oiieaasst"))

# Obfuscations that exceed the automata's maximum edit distance: invisible characters, full-width
# or mathematical letters, separators between all letters, and repeated letters.
_SEPARATED_LETTERS_PATTERN = re.compile(r"(?:\w[._*-]){3,}\w")
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1{2,}")
_OBFUSCATION_PATTERN = "|".join(
    [
        r"[\p{Cf}\x{FF01}-\x{FF5E}\x{1D400}-\x{1D7FF}]",
        r"^(?:.[._*-]){3}",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)

# A stem is a prefix that groups words which are too rare to learn individually.
STEM_LENGTH = 4

# Minimum number of distinct contexts in toxic documents required to learn a term.
_MIN_SUPPORT = 3

# A term is high-confidence if its toxic ratio, smoothed with one extra clean use, is at least this.
_HIGH_CONFIDENCE_THRESHOLD = 0.95

# Prior feature weights, before fitting to labels. The first four weight unquoted hits by match type.
_PRIOR_WEIGHTS = {
    "exact": 6.0,
    "one edit": 2.5,
    "two edits": 1.5,
    "doubtful": 3.5,
    "aimed": 2.0,
    "mentioned": 0.0,
    "hits per hundred words": 0.0,
    "thousands of words": 0.0,
    "bias": -3.0,
}
_EXACT, _ONE_EDIT, _, _DOUBTFUL, _AIMED, _MENTIONED, _DENSITY, _LENGTH, _BIAS = range(
    len(_PRIOR_WEIGHTS)
)
_BENIGN = -1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of toxic terms and the feature weights used to score hits.

    `ambiguous` terms and words that start with one of `stems` count as low-confidence hits.
    `innocent` is an allowlist of words that only resemble a toxic term.
    """

    lexicon: Lexicon
    ambiguous: Sequence[str] = ()
    stems: Sequence[str] = ()
    innocent: Sequence[str] = ()
    weights: Sequence[float] = tuple(_PRIOR_WEIGHTS.values())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so that later crawls can be scored consistently."""
        save_arrays(spark, path, **{**vars(self), "lexicon": self.lexicon.terms})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        fields = {
            name: values.tolist() for name, values in load_arrays(spark, path).items()
        }
        return cls(Lexicon(fields.pop("lexicon")), **fields)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid((self.features(texts) * self.weights).sum(axis=1))

    def kinds(self, terms: pa.Array) -> np.ndarray:
        """Return each term's match type: its lexicon edit distance, `_DOUBTFUL` or `_BENIGN`."""
        distances = self.lexicon.distances(terms)
        has_stem = is_in_word_list(
            pc.utf8_slice_codeunits(terms, 0, STEM_LENGTH), self.stems
        )
        cases = [
            (is_in_word_list(terms, self.ambiguous), _DOUBTFUL),
            (distances == 0, _EXACT),
            (is_in_word_list(terms, self.innocent), _BENIGN),
            (has_stem, _DOUBTFUL),
            (distances != NO_MATCH, distances),
        ]
        return np.select(*zip(*cases), _BENIGN)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, in `_PRIOR_WEIGHTS` order. Repeated terms count once."""
        tokens = _NormalizedTokens(texts)
        match_types = self.kinds(tokens.terms)
        hits = np.flatnonzero((match_types != _BENIGN)[tokens.term_ids])
        positions = tokens.positions[hits]
        hit_batches = np.array_split(positions, len(positions) // _HIT_BATCH_SIZE + 1)
        mentioned, targeted = np.hstack(
            [_compute_context_scores(tokens.words, batch) for batch in hit_batches]
        )

        hit_features = np.zeros((len(hits), len(_PRIOR_WEIGHTS)))
        hit_features[np.arange(len(hits)), match_types[tokens.term_ids[hits]]] = (
            1 - mentioned
        )
        hit_features[:, _AIMED], hit_features[:, _MENTIONED] = (
            targeted * (1 - mentioned),
            mentioned,
        )

        text_term_keys = (
            tokens.words.text_at(positions) * len(match_types) + tokens.term_ids[hits]
        )
        unique_keys, inverse = np.unique(text_term_keys, return_inverse=True)
        max_per_term = np.zeros((len(unique_keys), len(_PRIOR_WEIGHTS)))
        np.maximum.at(max_per_term, inverse, hit_features)
        totals = np.zeros((len(texts), len(_PRIOR_WEIGHTS)))
        np.add.at(totals, unique_keys // max(len(match_types), 1), max_per_term)
        n_close_matches = totals[:, [_EXACT, _ONE_EDIT, _DOUBTFUL]].sum(axis=1)
        totals[:, _DENSITY] = 100 * n_close_matches / (100 + tokens.words.lengths)
        # Long texts have more hits by chance, but padding must not offset a high-confidence hit.
        totals[:, _LENGTH] = tokens.words.lengths / 1000 * (totals[:, _EXACT] < 1)
        totals[:, _BIAS] = 1
        return np.log2(1 + totals)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column between 0 and 1, replacing any existing column of that name.

    The score depends only on the full `text`, so duplicate rows score the same. A null or empty
    text scores like any text without hits. Other columns are preserved, and there is no shuffle.
    """
    return docs.withColumn("score", _build_score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows whose score (see `score_toxicity`) is below `threshold`."""
    return docs.filter(_build_score_column(model) < threshold)


def _build_score_column(model: ToxicityModel) -> Column:
    return apply_text_scorer(model.scores, text_or_empty())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    known_terms: Iterable[str] = (),
    misspelled_weight: float = 0.1,
) -> ToxicityModel:
    """Fit a model on at most `max_rows` labeled documents, excluding the holdout set.

    The sample also bounds the model size, since each learned word must occur in it several times.
    `known_terms` are lowercased and added to the lexicon. Labeled data rarely contains evasive
    spellings, so it is augmented with copies of the toxic examples in which exact hits become
    one-edit hits, with a sample weight of `misspelled_weight`. Without usable labels, the model
    contains only `known_terms` and keeps its prior weights.
    """
    with materialized(
        sample_training_examples(docs, labels, label_col, max_rows)
    ) as examples:
        occurrences = examples.mapInArrow(
            _count_terms, "term string, context long, clean long"
        )
        counts = occurrences.groupBy("term").agg(
            count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
        )
        with materialized(counts) as counts:
            terms, stems = _select_toxic_terms(counts)
            known = set(map(str.lower, known_terms))
            ambiguous = [
                t
                for t, ratio in terms.items()
                if ratio < _HIGH_CONFIDENCE_THRESHOLD and t not in known
            ]
            model = ToxicityModel(Lexicon([*terms, *known]), ambiguous, list(stems))
            model = replace(model, innocent=_find_benign_near_matches(counts, model))
        features, is_toxic = collect_features(
            examples, model.features, len(_PRIOR_WEIGHTS)
        )

    misspelled = features[is_toxic == 1]
    misspelled[:, _ONE_EDIT] = misspelled[:, [_EXACT, _ONE_EDIT]].max(axis=1)
    misspelled[:, _EXACT] = 0
    weights = fit_logistic(
        np.vstack([features, misspelled]),
        np.append(is_toxic, np.ones(len(misspelled))),
        np.append(np.ones(len(features)), np.full(len(misspelled), misspelled_weight)),
        prior=np.array(model.weights),
    )
    return replace(model, weights=tuple(weights))


class _NormalizedTokens:
    """The terms in a batch of texts: words lowercased, stripped of punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts.of(texts)
        normalized = TokenizedTexts.of(_normalize_words(self.words.vocabulary))
        n_terms = normalized.lengths[self.words.ids]
        self.terms = normalized.vocabulary
        self.term_ids = normalized.ids[
            concat_ranges(normalized.starts[self.words.ids], n_terms)
        ]
        self.positions = np.repeat(np.arange(len(n_terms)), n_terms)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize each word into a space-separated string of terms."""
    words = pc.utf8_trim(pc.utf8_lower(words), _OUTER_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    deobfuscated = pa.array(
        map(_deobfuscate, words.filter(is_obfuscated).to_pylist()), words.type
    )
    words = pc.replace_with_mask(words, is_obfuscated, deobfuscated)

    is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    non_alpha = decoded = words.filter(is_non_alpha)
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    has_letters = pc.utf8_is_lower(non_alpha)
    separated = pc.replace_substring_regex(
        pc.if_else(has_letters, decoded, non_alpha), r"[^\pL\pM*]+", " "
    )
    return pc.replace_with_mask(words, is_non_alpha, separated)


def _deobfuscate(word: str) -> str:
    """Remove obfuscation from a word. Repeated letters collapse to two, one edit away from one."""
    visible = "".join(char for char in word if unicodedata.category(char) != "Cf")
    word = unicodedata.normalize("NFKC", visible).lower().strip(_OUTER_PUNCTUATION)
    return _REPEATED_LETTER_PATTERN.sub(
        r"\1\1", word[::2] if _SEPARATED_LETTERS_PATTERN.fullmatch(word) else word
    )


def _compute_context_scores(
    words: TokenizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two 0-1 scores per position: the word is quoted or reported, and it targets someone."""
    window = positions[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    text_indices = words.text_at(positions)[:, None]
    in_bounds = (window >= words.bounds[text_indices]) & (
        window < words.bounds[text_indices + 1]
    )
    context_ids, inverse = np.unique(
        words.ids.take(window, mode="clip"), return_inverse=True
    )
    context_words = words.vocabulary.take(context_ids)

    def match_context(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(context_words, pattern, ignore_case=True)
        return (
            matches.to_numpy(zero_copy_only=False)[inverse].reshape(window.shape)
            & in_bounds
        )

    def distance_to_first(mask: np.ndarray) -> np.ndarray:
        return np.where(mask.any(axis=1), mask.argmax(axis=1), np.inf)

    opens = match_context(rf"^[^\pL\pN]*[{_QUOTES}].*\pL")
    closes = match_context(rf"\pL.*[{_QUOTES}][^\pL\pN]*$")
    center = CONTEXT_WORDS
    quote_opened = distance_to_first(opens[:, center::-1]) < 1 + distance_to_first(
        closes[:, center - 1 :: -1]
    )
    quote_closed = distance_to_first(closes[:, center:]) < 1 + distance_to_first(
        opens[:, center + 1 :]
    )
    reporting, addressing = (
        match_context(rf"^\PL*(?:{'|'.join(cues)})(?:\PL|$)")
        for cues in (REPORTING_CUES, ADDRESSING_CUES)
    )
    reported = reporting[:, center - CUE_WORDS : center].any(axis=1)
    targeted = addressing[:, center - CUE_WORDS : center + CUE_WORDS + 1].any(axis=1)
    return (
        np.minimum(
            0.9 * (quote_opened & quote_closed) + 0.7 * (reported & ~targeted), 1
        ),
        targeted,
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's clean-document count and its first context in each toxic document.

    Duplicates of a toxic document share context hashes, so they cannot inflate the toxic counts of
    its benign words.
    """
    for batch in (
        full_batch[span]
        for full_batch in batches
        for span in iter_text_slices(full_batch["text"])
    ):
        tokens = _NormalizedTokens(batch["text"])
        text_indices = tokens.words.text_at(tokens.positions)
        _, first_uses = np.unique(
            text_indices * len(tokens.terms) + tokens.term_ids, return_index=True
        )
        is_toxic = batch["label"].to_numpy()[text_indices[first_uses]] == 1
        n_clean = np.bincount(
            tokens.term_ids[first_uses[~is_toxic]], minlength=len(tokens.terms)
        )
        null_contexts = pa.nulls(len(n_clean), pa.int64())
        yield pa.record_batch(
            {"term": tokens.terms, "context": null_contexts, "clean": n_clean}
        )

        toxic_uses = first_uses[is_toxic]
        hashes = tokens.words.vocabulary_hashes()[tokens.words.ids]
        bounds = tokens.words.bounds
        prev_hashes = hashes[
            np.maximum(
                tokens.positions[toxic_uses] - 1, bounds[text_indices[toxic_uses]]
            )
        ]
        next_hashes = hashes[
            np.minimum(
                tokens.positions[toxic_uses] + 1,
                bounds[text_indices[toxic_uses] + 1] - 1,
            )
        ]
        yield pa.record_batch(
            {
                "term": tokens.terms.take(tokens.term_ids[toxic_uses]),
                "context": (splitmix64(prev_hashes) ^ next_hashes).view(np.int64),
                "clean": np.zeros(len(toxic_uses), np.int64),
            }
        )


def _select_toxic_terms(counts: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Select the terms, and the stems of the remaining terms, that occur mostly in toxic documents.

    Each must pass a likelihood-ratio test, corrected for the number of terms tested.
    """
    n_toxic, n_clean = col("toxic"), col("clean")
    total = n_toxic + n_clean
    base_rate, n_tested = counts.agg(
        try_divide(F.sum(n_toxic), F.sum(total)), count_if(total >= _MIN_SUPPORT)
    ).first()
    if not n_tested or base_rate in (0, 1):
        return {}, {}
    log_likelihood_ratio = sum(
        n * log(greatest(n, lit(1)) / (total * rate))
        for n, rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    is_significant = (
        (n_toxic >= _MIN_SUPPORT)
        & (n_toxic / total > (1 + base_rate) / 2)
        & (log_likelihood_ratio > math.log(n_tested))
    )
    stem_counts = (
        counts.filter(~is_significant & (length("term") >= STEM_LENGTH))
        .groupBy(left("term", lit(STEM_LENGTH)).alias("term"))
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_clean).alias("clean"))
    )
    return _compute_toxic_ratios(counts.filter(is_significant)), _compute_toxic_ratios(
        stem_counts.filter(is_significant)
    )


def _find_benign_near_matches(counts: DataFrame, model: ToxicityModel) -> list[str]:
    """Return the near matches used mostly in clean documents, i.e. real words, not misspellings.

    Words seen only once are excluded, so that some false positives remain when fitting the weights.
    """

    @arrow_udf("boolean")
    def is_near_match(terms: pa.Array) -> pa.Array:
        return pa.array(model.kinds(terms) > _EXACT)

    mostly_clean = counts.filter("clean > 1 AND clean > toxic")
    return list(_compute_toxic_ratios(mostly_clean.filter(is_near_match("term"))))


def _compute_toxic_ratios(counts: DataFrame) -> dict[str, float]:
    return dict(
        sorted(counts.selectExpr("term", "toxic / (toxic + clean + 1)").collect())
    )
