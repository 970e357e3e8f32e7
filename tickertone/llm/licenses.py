"""Detect license notices in documents by aligning the text with templates. No shuffle is required."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import map_texts
from tickertone.llm.documents import with_document_key
from tickertone.llm.license_templates import QUALIFIERS, TEMPLATES, LicenseTemplate
from tickertone.llm.patience import Pair, align

# A dotted version number is tokenized as a single word.
_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=[0-9])(?:\.[0-9]+)+)?")

# A hyphenated suffix indicates a different license, except "-only" and "-or-later", which only set the allowed versions.
_IDENTIFIER_SUFFIX_PATTERN = re.compile(r"-(?!only\b|or-later\b)\w")

# Maximum notice length relative to its template. Prevents words scattered across a long text from forming a match.
_MAX_SPAN_RATIO = 1.5

_NOTICES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, license: string, coverage: double>>"
)
_NOTICE_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "license": pa.string(),
    "coverage": pa.float64(),
}


class _Match(NamedTuple):
    """A match over word positions [first, last]. `cost` is missing + inserted - aligned words; lower is better."""

    cost: int
    license: str
    first: int
    last: int
    coverage: float
    is_identifier: bool


class _Matcher:
    """Matches a single template against tokenized text."""

    def __init__(self, template: LicenseTemplate, min_coverage: float):
        self.license = template.license
        self.is_identifier = template.is_identifier
        self.words = _words(template.text)
        self.counts = Counter(self.words)
        self.keywords = set(_words(template.keywords))
        self.needed = math.ceil(round(min_coverage * len(self.words), 9))
        if not self.words or not self.keywords <= set(self.words):
            raise ValueError(
                f"a template of {self.license} has no words, or lacks one of its keywords"
            )

    def may_match(self, present_words: set[str]) -> bool:
        """Return whether a text with these words contains all keywords and could reach the minimum coverage."""
        return (
            self.keywords <= present_words
            and sum(self.counts[word] for word in present_words) >= self.needed
        )

    def matches(self, words: list[str]) -> Iterator[_Match]:
        """Yield the alignments that reach the minimum coverage. One notice may yield several overlapping matches."""
        window_size = math.ceil(_MAX_SPAN_RATIO * len(self.words))
        for start in self._promising_starts(words, window_size):
            pairs = align(words[start : start + window_size], self.words)
            if len(pairs) >= self.needed and self._names_this_license(
                words[start : start + window_size], pairs
            ):
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                n_missing = len(self.words) - len(pairs)
                n_inserted = last + 1 - first - len(pairs)
                cost = n_missing + n_inserted - len(pairs)
                coverage = len(pairs) / len(self.words)
                yield _Match(
                    cost, self.license, first, last, coverage, self.is_identifier
                )

    def _names_this_license(self, words: list[str], pairs: list[Pair]) -> bool:
        """Return whether all keywords are aligned and no inserted word indicates a different license or version."""
        for (text_pos, template_pos), (next_text_pos, next_template_pos) in pairwise(
            pairs
        ):
            gap = words[text_pos + 1 : next_text_pos]
            splits_name = self.keywords.issuperset(
                self.words[template_pos : next_template_pos + 1]
            )
            versions = (
                word
                for previous, word in pairwise(words[text_pos:next_text_pos])
                if previous in ("version", "v")
            )
            if gap and (
                splits_name
                or not QUALIFIERS.isdisjoint(gap)
                or any(word[0].isdigit() for word in versions)
            ):
                return False
        return self.keywords <= {self.words[pos] for _, pos in pairs}

    def _promising_starts(self, words: list[str], window_size: int) -> Iterator[int]:
        """Yield the start of each sliding window that contains enough of the template's words, in any order."""
        positions = [pos for pos, word in enumerate(words) if word in self.counts]
        missing_counts = self.counts.copy()
        n_matched = 0
        right = 0
        for start in positions:
            while right < len(positions) and positions[right] < start + window_size:
                n_matched += missing_counts[words[positions[right]]] > 0
                missing_counts[words[positions[right]]] -= 1
                right += 1
            if n_matched >= self.needed:
                yield start
            missing_counts[words[start]] += 1
            n_matched -= missing_counts[words[start]] > 0


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Return each `doc_id` with its `notices`: `start`, `end` (code points, exclusive), `license` and `coverage`.

    Coverage is the fraction of a template's words that patience alignment finds in order and close together, anywhere
    in the text and ignoring case and punctuation. When notices overlap, the best match is kept, with ties broken by
    license name. A notice with a different version, or with an extra word in the license name, is not matched to the
    related license; it is reported only if it has its own template.

    Null and empty texts have no notices. Each row is scanned independently, including duplicates and rows with a null
    id. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scan = partial(
        _scan, matchers=[_Matcher(template, min_coverage) for template in templates]
    )
    return with_document_key(docs).select(
        "doc_id",
        map_texts(F.col("text"), lambda: scan, _NOTICES_SCHEMA).alias("notices"),
    )


def _scan(texts: pa.Array, matchers: list[_Matcher]) -> pa.Array:
    vocabulary = {word for matcher in matchers for word in matcher.words}
    notices_per_text = []
    for text in texts.to_pylist():
        words = _words(text)
        present_words = vocabulary.intersection(words)
        matches = {
            match
            for matcher in matchers
            if matcher.may_match(present_words)
            for match in matcher.matches(words)
        }
        notices_per_text.append(_select_best_notices(text, matches) if matches else [])
    return pa.array(notices_per_text, pa.list_(pa.struct(_NOTICE_FIELDS)))


def _select_best_notices(
    text: str, matches: set[_Match]
) -> list[tuple[int, int, str, float]]:
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    notices, covered_positions = [], set()
    for match in sorted(matches):
        if match.is_identifier and _IDENTIFIER_SUFFIX_PATTERN.match(
            text, spans[match.last][1]
        ):
            continue
        if covered_positions.isdisjoint(
            positions := range(match.first, match.last + 1)
        ):
            covered_positions.update(positions)
            notices.append(
                (
                    spans[match.first][0],
                    spans[match.last][1],
                    match.license,
                    match.coverage,
                )
            )
    return sorted(notices)


def _words(text: str) -> list[str]:
    return [word.lower().removesuffix(".0") for word in _WORD_PATTERN.findall(text)]
