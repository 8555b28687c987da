"""Document quality scoring with labeling rules whose weights are learned from the corpus.

This is weak supervision as in Dawid and Skene (1979): each document is either good or junk, and
each rule has its own accuracy when it does not abstain. Expectation-maximisation estimates the
accuracies from the agreement between rules, without labels. Documents are filtered on the posterior
probability rather than on any single failed rule. Texts are processed only with built-in SQL
functions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from wardlake.llm.corpus import WORD_PATTERN, deduplicate_by_id, stage, select_texts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# The model is fitted on vote pattern counts alone, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

_PRIOR_ACCURACY = 0.8
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

# Regular expressions whose matches are counted in each text.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_doubled_marks": r"[!?#*$%&]{2,}",
    "n_short_words": r" \p{Ll}{1,3}(?=[\s,.])",
}

_UNBOUNDED = math.inf
Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes on the ratio of two :func:`compute_text_statistics` columns.

    It abstains unless the ratio lies in the inclusive range ``junk`` or ``good``.
    """

    name: str
    count: str
    per: str
    junk: tuple[float, float]
    good: tuple[float, float] | None = None

    def vote(self) -> Column:
        """Return 1 for good, -1 for junk, or 0 to abstain, including when the denominator is 0."""
        ratio = try_divide(self.count, self.per)
        is_good = ratio.between(*self.good) if self.good else lit(False)
        return (
            when(ratio.between(*self.junk), -1)
            .when(is_good, 1)
            .otherwise(0)
            .alias(self.name)
        )


RULES = (
    LabelingRule(
        "letters",
        "n_non_letters",
        "word_chars",
        junk=(0.15, _UNBOUNDED),
        good=(0, 0.08),
    ),
    LabelingRule(
        "function_words", "n_short_words", "n_words", junk=(0, 0.04), good=(0.15, 0.7)
    ),
    LabelingRule("variety", "n_distinct_words", "n_words", junk=(0, 0.1)),
    LabelingRule("symbols", "n_symbols", "n_words", junk=(0.2, _UNBOUNDED)),
    LabelingRule("capitals", "n_capitals", "word_chars", junk=(0.4, _UNBOUNDED)),
    LabelingRule(
        "doubled_marks", "n_doubled_marks", "n_words", junk=(0.15, _UNBOUNDED)
    ),
    LabelingRule("long_words", "word_chars", "n_words", junk=(12, _UNBOUNDED)),
    LabelingRule("short_lines", "n_words", "n_lines", junk=(0, 3)),
    LabelingRule("repeated_lines", "n_dup_lines", "n_lines", junk=(0.3, _UNBOUNDED)),
    LabelingRule(
        "repeated_passages", "n_repeat_words", "n_words", junk=(0.2, _UNBOUNDED)
    ),
)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``func`` references it inside array functions."""
    return transform(array(value), lambda x: func(x))[0]


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once in ``windows``."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(sorted_entries, index + offset)["words"] for offset in (-1, 1)
            )
            return (entry["words"] == prev_words) | (entry["words"] == next_words)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, non_overlapping_length), lit(0), lambda acc, x: acc + x
        )

    entries = transform(
        windows, lambda w, i: struct(w.alias("words"), i.alias("start"))
    )
    count = _bind_once(
        _bind_once(sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(
        size(words) > REPEAT_WINDOW,
        _bind_once(windows, _count_words_in_repeated_windows),
    ).otherwise(0)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id and the counts used by the rules, which are all 0 for a null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only lines
    containing a word are counted, and ``n_dup_lines`` counts those equal to an earlier line.
    ``n_repeat_words`` counts the words in any eight-word window that occurs more than once,
    including its first occurrence.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    token_columns = {
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": lines,
    }
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_distinct_words": size(array_distinct("words")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        **{
            name: regexp_count("text", lit(pattern))
            for name, pattern in _COUNT_PATTERNS.items()
        },
    }
    tokenised = select_texts(docs).withColumns(token_columns)
    return tokenised.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy when it votes."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the log odds that a document with these votes is good."""
        evidence = sum(
            vote * _log_odds(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return evidence + _log_odds(self.good_share)


def _smoothed_accuracy(successes: float, trials: float) -> float:
    return (successes + _PRIOR_ACCURACY * _PRIOR_DOCUMENTS) / (
        trials + _PRIOR_DOCUMENTS
    )


def _em_step(model: LabelModel, pattern_counts: Mapping[Votes, int]) -> LabelModel:
    """Run one expectation-maximisation step, clamping rule accuracies to at least 0.5."""
    expected_good = 0.0
    expected_correct = [0.0] * len(model.accuracies)
    vote_counts = [0] * len(model.accuracies)
    for votes, doc_count in pattern_counts.items():
        posterior = 1 / (1 + math.exp(-model.log_odds(votes)))
        expected_good += doc_count * posterior
        for rule_index, vote in enumerate(votes):
            if vote:
                expected_correct[rule_index] += doc_count * (
                    posterior if vote > 0 else 1 - posterior
                )
                vote_counts[rule_index] += doc_count
    accuracies = (
        max(_smoothed_accuracy(*counts), 0.5)
        for counts in zip(expected_correct, vote_counts)
    )
    return LabelModel(
        _smoothed_accuracy(expected_good, sum(pattern_counts.values())),
        tuple(accuracies),
    )


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Estimate rule accuracies from all rows of a DataFrame with one vote column per rule."""
    if not 1 <= len(votes.columns) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    count_rows = votes.groupBy(*votes.columns).count().collect()
    pattern_counts = {tuple(row[:-1]): row[-1] for row in sorted(count_rows)}
    model = LabelModel(_PRIOR_ACCURACY, (_PRIOR_ACCURACY,) * len(votes.columns))
    for _ in range(_MAX_ITERATIONS):
        previous_model = model
        model = _em_step(model, pattern_counts)
        if math.dist(previous_model.accuracies, model.accuracies) < _TOLERANCE:
            break
    return model


def judge_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return :func:`compute_text_statistics` and a quality decision for each document.

    Documents are first deduplicated with :func:`deduplicate_by_id`. ``votes`` holds each rule's
    vote, and ``quality`` is the probability that the document is good. ``base_failed`` flags
    documents that are rejected regardless of votes: those with fewer than 20 words, including null
    or empty texts, or with over 30% of their words in repeated windows. Any other document is
    ``kept`` if its quality is at least ``min_probability``.
    """
    votes = struct(*(rule.vote() for rule in rules))
    stats_with_votes = stage(
        compute_text_statistics(deduplicate_by_id(docs))
    ).withColumn("votes", votes)
    model = fit_label_model(stats_with_votes.select("votes.*"))
    quality = 1 / (
        1 + exp(-model.log_odds([col("votes")[rule.name] for rule in rules]))
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & (quality >= min_probability)
    return stats_with_votes.withColumns(
        {"quality": quality, "base_failed": base_failed, "kept": is_kept}
    )
