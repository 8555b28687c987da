"""Test quality statistics against a pure-Python reference, and the label model against known accuracies."""

import random
from collections import Counter
from math import prod

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    numbered,
    generate_text,
    words_of,
)
from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.llm.quality import fit_label_model, judge_quality


def reference_base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_counts_match_reference(spark):
    rng = random.Random(13)
    fragments = ["a ", "b ", "\n", "\r\n", "<#>", "😀\t"]
    random_texts = [
        "".join(rng.choices(fragments, [9, 9, 3, 1, 1, 1], k=size))
        for size in range(200)
    ]
    texts = numbered(
        rng, [*EDGE_CASE_TEXTS, *random_texts, *("a " * count for count in (7, 8, 9))]
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result = judge_quality(create_documents_df(spark, texts)).select("doc_id", *columns)
    assert_rows_equal(
        result,
        [(doc_id, *reference_base_counts(text)) for doc_id, text in texts.items()],
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(14)
    accuracies = (0.95, 0.85, 0.75, 0.65, 0.55)

    def sample_votes():
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.7) for vote in votes)

    schema = ", ".join(f"rule_{i} INT" for i in range(len(accuracies)))
    model = fit_label_model(
        table(spark, schema, [sample_votes() for _ in range(30_000)])
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


@pytest.mark.parametrize("junk_each", [0, 10, 60])
def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark, junk_each):
    rng = random.Random(15)
    good_texts = [generate_text(rng, 20) for _ in range(100)]
    good_texts.append(generate_text(rng, 20) + "\nRefrain." * 9)
    junk_texts = [
        corrupt(generate_words(rng, 100))
        for _ in range(junk_each)
        for corrupt in (
            lambda words: "!! ".join(words).upper(),
            "$$$ ".join,
            "#7 ".join,
        )
    ]
    scored_df = judge_quality(
        create_documents_df(spark, dict(enumerate(good_texts + junk_texts)))
    )
    results = sorted(
        to_tuples(scored_df.select("doc_id", "kept", "votes.repeated_lines"))
    )
    assert [kept for _, kept, _ in results] == [True] * len(good_texts) + [False] * len(
        junk_texts
    )
    assert results[len(good_texts) - 1][2] == -1


def reference_posteriors(votes):
    """Compute per-document posteriors by expectation-maximisation, with a prior of ten pseudo-counts."""
    good_prior = 0.8
    accuracies = [0.8] * len(votes[0])
    for _ in range(600):
        posteriors = []
        for doc_votes in votes:
            active_votes = [
                (vote, accuracy)
                for vote, accuracy in zip(doc_votes, accuracies)
                if vote
            ]
            joint_good = good_prior * prod(
                accuracy if vote > 0 else 1 - accuracy
                for vote, accuracy in active_votes
            )
            joint_junk = (1 - good_prior) * prod(
                accuracy if vote < 0 else 1 - accuracy
                for vote, accuracy in active_votes
            )
            posteriors.append(joint_good / (joint_good + joint_junk))
        good_prior = (sum(posteriors) + 8) / (len(votes) + 10)
        for rule, rule_votes in enumerate(zip(*votes)):
            correct_probs = [
                p if vote > 0 else 1 - p
                for vote, p in zip(rule_votes, posteriors)
                if vote
            ]
            accuracies[rule] = max(
                (sum(correct_probs) + 8) / (len(correct_probs) + 10), 0.5
            )
    return posteriors


def test_quality_score_matches_reference_em_posterior(spark):
    rng = random.Random(30)
    corruptions = [
        str,
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text * 3,
    ]
    corruptions += [
        lambda text: text.replace(" ", "\n"),
        lambda text: text.replace(" k", " 77"),
    ]
    texts = [
        rng.choice(corruptions)(rng.choice(corruptions)(generate_text(rng, 6)))
        for _ in range(50)
    ]
    texts += [generate_text(rng, 6) for _ in range(100)]
    scored_rows = judge_quality(
        create_documents_df(spark, dict(enumerate(texts)))
    ).collect()
    expected = reference_posteriors([tuple(row.votes) for row in scored_rows])
    assert [row.quality for row in scored_rows] == pytest.approx(expected, abs=1e-6)
    expected_kept = [
        p >= 0.5 and not row.base_failed for p, row in zip(expected, scored_rows)
    ]
    assert [row.kept for row in scored_rows] == expected_kept and 10 < sum(
        expected_kept
    ) < 140
