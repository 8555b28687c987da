"""License detection in documents, using ordered signature rules.

A single Aho-Corasick pass over a chunk of texts finds the rules' keywords, and each rule's regular
expression runs only on the texts that contain its keyword. Overlapping matches are resolved by
priority and containment, so that "GNU Lesser General Public License" is not also detected as the
GPL. Texts are scanned within their partitions, without a shuffle.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    array_prepend,
    array_sort,
    coalesce,
    col,
    element_at,
    lit,
)

from wardlake.llm.batches import Batches, Columns, map_batches, chunk_by_text_size
from wardlake.llm.corpus import select_texts
from wardlake.llm.ragged import counts_to_bounds, from_strings, to_strings
from wardlake.llm.signatures import CONFIDENCE, TERMS, VETO, Rule, load_default_rules
from wardlake.llm.words import SPACE, split_words

# Maps phrases to labels. Every occurrence is reported, independently of the rules.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else SPACE
    for byte in range(256)
).lower()
_LOCATION_TYPE = "STRUCT<label STRING, first_word BIGINT>"
_DETECTION_TYPE = (
    "STRUCT<label STRING, terms STRING, kind STRING, confidence DOUBLE, "
    "first_word BIGINT, n_words BIGINT, start BIGINT, end BIGINT>"
)


class Match(NamedTuple):
    """A rule match over the half-open word range [``first``, ``end``)."""

    first: int
    end: int
    rule_no: int


def resolve_matches(matches: Iterable[Match], rules: Sequence[Rule]) -> list[Match]:
    """Resolve overlapping matches and return the remaining non-veto matches in text order.

    Matches are processed by priority, then longest first, then by rule order and text position. A
    match is suppressed if an already accepted match contains it, or overlaps it and belongs to the
    same family.
    """
    matches_by_word: dict[int, list[Match]] = defaultdict(list)

    def precedence(match: Match) -> tuple[int, ...]:
        return (
            rules[match.rule_no].rank,
            match.first - match.end,
            match.rule_no,
            match.first,
        )

    def suppresses(prior: Match, match: Match) -> bool:
        contains = prior.first <= match.first and match.end <= prior.end
        return contains or rules[prior.rule_no].family == rules[match.rule_no].family

    accepted = []
    for match in sorted(matches, key=precedence):
        words = range(match.first, match.end)
        if not any(
            suppresses(prior, match)
            for word in words
            for prior in matches_by_word[word]
        ):
            accepted.append(match)
            for word in words:
                matches_by_word[word].append(match)
    return sorted(match for match in accepted if rules[match.rule_no].kind != VETO)


class _NormalizedText:
    """A chunk's normalized words joined into one ``line``, with a single space around each word."""

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = from_strings(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        words = split_words(to_strings(normalized, bounds))
        keep_mask = words.data > SPACE
        keep_mask[words.ends] = True
        self.line = " " + str(np.maximum(words.data[keep_mask], SPACE), "utf-8")
        self.counts = words.counts

        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        self._starts, self._ends, self._text_starts = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                words.starts,
                words.ends,
                bounds + np.arange(len(bounds)),
            )
        )
        self._bounds = words.bounds
        self._spaces = counts_to_bounds(self._ends - self._starts + 1)

    def texts_at(self, positions: Sequence[int]) -> list[int]:
        """Map positions in ``line`` to text indices; a space belongs to the preceding word."""
        return (np.searchsorted(self._spaces[self._bounds], positions) - 1).tolist()

    def find(self, pattern: re.Pattern, text_no: int) -> Iterator[tuple[int, int]]:
        """Yield the half-open word range of each match of ``pattern`` in a text."""
        spaces = self._spaces[self._bounds[text_no] : self._bounds[text_no + 1] + 1]
        for regex_match in pattern.finditer(self.line, spaces[0], spaces[-1] + 1):
            yield tuple(np.searchsorted(spaces, regex_match.span(1)).tolist())

    def span(self, text_no: int, match: Match) -> tuple[int, int]:
        """Return a match's start and end offsets in the original text, in code points."""
        word_offset = self._bounds[text_no]
        text_start = self._text_starts[text_no]
        start = self._starts[word_offset + match.first]
        end = self._ends[word_offset + match.end - 1]
        return start - text_start, end - text_start


class _LicenseScanner:
    """Matches rules and phrases, prefiltered by a keyword automaton that is built once per task."""

    def __init__(self, rules: Sequence[Rule], phrases: Mapping[str, str]) -> None:
        self._rules = rules
        self._pattern = cache(
            lambda rule_no: re.compile(f"( {rules[rule_no].pattern})(?= )")
        )
        self._phrases = {f" {phrase} ": label for phrase, label in phrases.items()}
        self._gated: dict[str, list[int]] = {phrase: [] for phrase in self._phrases}
        for rule_no, rule in enumerate(rules):
            self._gated.setdefault(rule.keyword, []).append(rule_no)
        self._keywords = ahocorasick.Automaton()
        for keyword in self._gated:
            self._keywords.add_word(keyword, keyword)
        self._keywords.make_automaton()

    def _keywords_by_text(self, words: _NormalizedText) -> dict[int, set[str]]:
        hits = list(self._keywords.iter(words.line)) if self._gated else []
        keywords_by_text = defaultdict(set)
        for text_no, (_, keyword) in zip(
            words.texts_at([end for end, _ in hits]), hits
        ):
            keywords_by_text[text_no].add(keyword)
        return keywords_by_text

    def _places(
        self, words: _NormalizedText, text_no: int, keywords: set[str]
    ) -> list[tuple]:
        occurrences = (
            (first_word, self._phrases[phrase])
            for phrase in keywords & self._phrases.keys()
            for first_word, _ in words.find(
                re.compile(f"( )(?={re.escape(phrase[1:])})"), text_no
            )
        )
        return [(label, first_word) for first_word, label in sorted(occurrences)]

    def _detections(
        self, words: _NormalizedText, text_no: int, keywords: set[str]
    ) -> Iterator[tuple]:
        matches = (
            Match(*span, rule_no)
            for keyword in keywords
            for rule_no in self._gated[keyword]
            for span in words.find(self._pattern(rule_no), text_no)
        )
        for match in resolve_matches(matches, self._rules):
            rule = self._rules[match.rule_no]
            n_words = match.end - match.first
            rule_fields = rule.label, rule.terms, rule.kind, CONFIDENCE[rule.kind]
            yield *rule_fields, match.first, n_words, *words.span(text_no, match)

    def scan(self, chunk: pa.RecordBatch) -> Columns:
        """Return each text's word count, phrase locations and license detections."""
        words = _NormalizedText(chunk["text"])
        locations = [()] * len(chunk)
        detections = [()] * len(chunk)
        for text_no, keywords in self._keywords_by_text(words).items():
            locations[text_no] = self._places(words, text_no, keywords)
            detections[text_no] = list(self._detections(words, text_no, keywords))
        base_columns = {"doc_id": chunk["doc_id"], "n_words": words.counts}
        return base_columns | {"phrases": locations, "detections": detections}


def _strictest_terms(terms: Column) -> Column:
    strictness_order = lit(list(TERMS))
    return element_at(
        array_intersect(strictness_order, array_prepend(terms, TERMS[0])), -1
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] | None = None,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Return doc_id, n_words, phrases, detections, labels, terms and score for every row.

    ``detections`` lists the matches of ``rules`` that remain after :func:`resolve_matches`, each
    with its zero-based word range and its start and end offsets in code points. ``labels`` holds
    their sorted distinct labels, ``terms`` their strictest terms, and ``score`` their highest
    confidence. ``phrases`` lists every occurrence of the given phrases, which must be lowercase
    words separated by single spaces; rules never suppress these.

    A null or empty text yields zero words, empty lists, terms "none" and score 0. Texts are never
    truncated. Duplicate rows and null ids are preserved.
    """
    rules = load_default_rules() if rules is None else rules

    def scan(batches: Batches) -> Iterator[Columns]:
        return map(_LicenseScanner(rules, phrases).scan, chunk_by_text_size(batches))

    match_schema = (
        f"phrases ARRAY<{_LOCATION_TYPE}>, detections ARRAY<{_DETECTION_TYPE}>"
    )
    summary_columns = {
        "labels": array_sort(array_distinct("detections.label")),
        "terms": _strictest_terms(col("detections.terms")),
        "score": coalesce(array_max("detections.confidence"), lit(0.0)),
    }
    scanned = map_batches(
        select_texts(docs), scan, f"doc_id BIGINT, n_words BIGINT, {match_schema}"
    )
    return scanned.withColumns(summary_columns)
