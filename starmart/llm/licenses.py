"""Detects license texts and notices in documents by aligning them with templates.

Each template has seed words: enough of its rare words that every match must contain at least one.
A single vectorized search for the seeds therefore prefilters documents with no false negatives.
The text on both sides of each seed hit is then aligned with the template using patience alignment.
The scan runs in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starmart.llm.license_templates import TEMPLATES, LicenseTemplate
from starmart.llm.patience import AlignedPair, align
from starmart.llm.rows import text_or_empty

# Matches a run of letters or a number such as 2.1.
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_CANONICAL_SPELLINGS = {
    "agplv": "agpl",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "licence": "license",
    "licenced": "licensed",
    "neighbouring": "neighboring",
    "noderivs": "noderivatives",
    "v": "version",
}

# Maximum ratio of match to template length, allowing for added names, list numbers and addresses.
_MAX_SPAN_RATIO = 1.5

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _Match(NamedTuple):
    start: int
    end: int
    license: str
    coverage: float
    fit: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column listing every license found in `text`, in order of appearance.

    Each match has a `license`, a `coverage` (the fraction of template words aligned), and `start`
    and `end` offsets in code points (zero-based, end exclusive). Matching ignores case, punctuation
    and line breaks. When matches overlap, the highest-scoring one is kept, with ties broken by
    position and then by license name. Null and empty texts have no matches. Each row's result
    depends only on its text. Other columns are preserved, but an existing `licenses` is replaced.

    A match must cover `min_coverage` of either the template or its `grant`. The opening of a
    license is therefore detected on its own, and reports its lower coverage of the full template.
    """
    scanner = _LicenseScanner(templates, min_coverage)

    @arrow_udf(
        "array<struct<license: string, coverage: double, start: long, end: long>>"
    )
    def find_licenses(texts: pa.Array) -> pa.Array:
        seed_mask = pc.match_substring_regex(texts, scanner.any_seed, ignore_case=True)
        matches = (
            scanner.scan(text.as_py()) if has_seed else []
            for text, has_seed in zip(texts, seed_mask.to_pylist())
        )
        return pa.array(
            [[match._asdict() for match in row] for row in matches],
            pa.list_(_MATCH_TYPE),
        )

    return docs.withColumn("licenses", find_licenses(text_or_empty()))


def _normalize_words(text: str) -> list[str]:
    words = [token.lower().removesuffix(".0") for token in _TOKEN_PATTERN.findall(text)]
    return list(map(_CANONICAL_SPELLINGS.get, words, words))


class _CompiledTemplate:
    """A license template preprocessed for alignment."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license = template.license
        self.min_coverage = min_coverage
        self.words = _normalize_words(template.text)
        self.key_words = _normalize_words(template.key_words)
        if not self.words or not set(self.key_words) <= set(self.words):
            raise ValueError(
                f"a template of {self.license} needs a text that holds its key words"
            )
        passages = [range(len(self.words))]
        if grant := _normalize_words(template.grant):
            passages.append(self._place_of(grant))
        self.has_grant = bool(grant)
        self.place_bits: Counter[str] = Counter()
        for pos, word in enumerate(self.words):
            self.place_bits[word] |= 1 << pos
        self.seeds = {passage: self._seeds(passage) for passage in passages}

    def _place_of(self, grant: list[str]) -> range:
        for start in range(len(self.words)):
            if self.words[start : start + len(grant)] == grant:
                return range(start, start + len(grant))
        raise ValueError(
            f"a template of {self.license} needs a text that holds its grant"
        )

    def _seeds(self, passage: range) -> list[int]:
        """Return seed positions in `passage` such that every match aligns at least one.

        This requires one more seed than the number of words a match may omit. Long words that are
        not repeated in the template are preferred because they tend to be rare. The first keyword
        is also a seed, since it is central to a notice.
        """
        n_words = len(passage)
        counts = Counter(self.words)
        min_aligned = next(
            n for n in range(n_words + 1) if n / n_words >= self.min_coverage
        )
        by_rarity = sorted(
            passage, key=lambda pos: (counts[self.words[pos]], -len(self.words[pos]))
        )
        rare_positions = by_rarity[: n_words - min_aligned + 1]
        key_word = next(filter(str.isalpha, self.key_words), None)
        return [
            pos
            for pos in passage
            if pos in rare_positions or self.words[pos] == key_word
        ]

    def could_match(self, vocabulary: set[str]) -> bool:
        """Return whether a text with this `vocabulary` could reach the minimum coverage."""
        return vocabulary.issuperset(self.key_words) and self._suffices(
            [word in vocabulary for word in self.words]
        )

    def _suffices(self, is_found: list[bool]) -> bool:
        return any(
            sum(is_found[passage.start : passage.stop]) / len(passage)
            >= self.min_coverage
            for passage in self.seeds
        )

    def matches(
        self, words: list[str], seed_hits: dict[str, list[int]]
    ) -> Iterator[_Match]:
        """Yield the matches found around each seed hit, with offsets measured in words."""
        for passage, seeds in self.seeds.items():
            matched_pairs: set[AlignedPair] = set()
            for text_pos, seed_pos in (
                (i, j) for j in seeds for i in seed_hits.get(self.words[j], ())
            ):
                if (text_pos, seed_pos) in matched_pairs:
                    continue
                pairs = self._align(words, text_pos, seed_pos, passage)
                pairs = _trim_alignment(pairs) if self.has_grant else pairs
                if match := self._judge(pairs):
                    matched_pairs.update(
                        (i, j) for i, j in pairs if i - j == text_pos - seed_pos
                    )
                    yield match

    def _align(
        self, words: list[str], text_pos: int, seed_pos: int, passage: range
    ) -> list[AlignedPair]:
        """Align `passage` with the text, extending both ways from `seed_pos` at `text_pos`."""
        head = self.words[passage.start : seed_pos][::-1]
        tail = self.words[seed_pos + 1 : passage.stop]
        left_span, right_span = (
            int(_MAX_SPAN_RATIO * n) + 2 for n in (len(head), len(tail) + 1)
        )
        left_context = words[max(text_pos - left_span, 0) : text_pos][::-1]
        right_context = words[text_pos + 1 : text_pos + right_span]
        window = [*left_context, words[text_pos], *right_context]
        if not all(word in window for word in self.key_words):
            return []

        def can_reach_coverage(span: range) -> bool:
            n_left = self._most_in_order(
                left_context[::-1], range(span.start, seed_pos)
            )
            n_right = self._most_in_order(right_context, range(seed_pos + 1, span.stop))
            return (n_left + 1 + n_right) / len(span) >= self.min_coverage

        if not any(can_reach_coverage(span) for span in self.seeds if seed_pos in span):
            return []
        return [
            *(
                (text_pos - 1 - i, seed_pos - 1 - j)
                for i, j in reversed(align(left_context, head))
            ),
            (text_pos, seed_pos),
            *(
                (text_pos + 1 + i, seed_pos + 1 + j)
                for i, j in align(right_context, tail)
            ),
        ]

    def _most_in_order(self, words: list[str], passage: range) -> int:
        """Return the longest common subsequence length, an upper bound on alignment length.

        Uses a bit-parallel algorithm.
        """
        unmatched = passage_mask = ((1 << len(passage)) - 1) << passage.start
        for word_mask in filter(None, map(self.place_bits.get, words)):
            if hits := unmatched & word_mask:
                unmatched = ((unmatched + hits) | (unmatched - hits)) & passage_mask
        return len(passage) - unmatched.bit_count()

    def _judge(self, pairs: list[AlignedPair]) -> _Match | None:
        positions = {pos for _, pos in pairs}
        has_key_words = {self.words[pos] for pos in positions}.issuperset(
            self.key_words
        )
        if not has_key_words or not self._suffices(
            [pos in positions for pos in range(len(self.words))]
        ):
            return None
        start, end = pairs[0][0], pairs[-1][0] + 1
        n_missing = len(self.words) - len(pairs)
        n_inserted = end - start - len(pairs)
        score = len(pairs) - n_missing - n_inserted
        return _Match(start, end, self.license, len(pairs) / len(self.words), score)


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        self.wordings = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self.sought = {
            template.words[seed]
            for template in self.wordings
            for seeds in template.seeds.values()
            for seed in seeds
        }
        variants = {
            variant
            for variant, word in _CANONICAL_SPELLINGS.items()
            if word in self.sought
        }
        alternation = "|".join(map(re.escape, sorted(self.sought | variants)))
        # A number is a separate token even when adjacent to a letter, so it needs no word boundary.
        number_patterns = (
            re.escape(word) for word in sorted(self.sought) if word[0].isdigit()
        )
        self.any_seed = "|".join(
            [f"(?:^|[^a-z])(?:{alternation})(?:$|[^a-z])", *number_patterns]
        )

    def scan(self, text: str) -> list[_Match]:
        words = _normalize_words(text)
        vocabulary = set(words)
        seed_hits = defaultdict(list)
        for position, word in enumerate(words):
            if word in self.sought:
                seed_hits[word].append(position)
        selected = _remove_overlapping_matches(
            match
            for template in self.wordings
            if template.could_match(vocabulary)
            for match in template.matches(words, seed_hits)
        )
        spans = (
            [token.span() for token in _TOKEN_PATTERN.finditer(text)]
            if selected
            else []
        )
        return [
            m._replace(start=spans[m.start][0], end=spans[m.end - 1][1])
            for m in selected
        ]


def _trim_alignment(pairs: list[AlignedPair]) -> list[AlignedPair]:
    """Return the highest-scoring slice of `pairs`, dropping chance alignments outside an excerpt."""
    best_slice = slice(0)
    best_score = 0
    start = 0
    score = 0
    for index, (position, _) in enumerate(pairs):
        score -= position - pairs[index - 1][0] - 1 if index else 0
        if score <= 0:
            start, score = index, 0
        # Each aligned word scores 1 for the match and 1 for avoiding the missing-word penalty.
        score += 2
        if score > best_score:
            best_slice = slice(start, index + 1)
            best_score = score
    return pairs[best_slice]


def _remove_overlapping_matches(matches: Iterable[_Match]) -> list[_Match]:
    selected: list[_Match] = []
    for match in sorted(matches, key=lambda match: (-match.fit, match)):
        insert_at = bisect_left(selected, match)
        neighbors = selected[max(insert_at - 1, 0) : insert_at + 1]
        if all(
            other.end <= match.start or match.end <= other.start for other in neighbors
        ):
            selected.insert(insert_at, match)
    return selected
