"""Test substring deduplication against a brute-force sliding-window lookup."""

import random
from itertools import groupby

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    numbered,
    words_of,
)
from tests.support.tables import assert_rows_equal, to_tuples
from wardlake.llm.substring_dedup import MAX_CONTEXTS, remove_repeated_passages


def expected_rows(texts, window):
    seen = set()
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, remaining_words, len(words), len(removed), tuple(
            (span[0], span[-1] + 1) for span in spans
        )


@pytest.mark.parametrize(
    ("window", "max_contexts"),
    [(50, MAX_CONTEXTS), (50, 1000), (50, 1), (7, 8), (1, 4)],
)
def test_removes_words_in_ngrams_seen_in_earlier_documents(
    large_spark, window, max_contexts
):
    rng = random.Random(6)
    passage = generate_words(rng, 120)
    original = generate_words(rng, 400)
    word_lists = [
        apply_random_edits(rng, original, rng.randint(0, 8)) for _ in range(15)
    ]
    for _ in range(90):
        start = rng.randint(0, 60)
        excerpt = passage[start : start + rng.randint(45, 60)]
        word_lists.append(
            generate_words(rng, rng.randint(0, 40))
            + excerpt
            + generate_words(rng, rng.randint(0, 9))
        )
    word_lists += [rng.choices("ab", [30, 1], k=200) for _ in range(10)]
    word_lists += [
        generate_words(rng, 60) * 3,
        ["x", "y", "z"] * 30,
        ["y", "z", "x"] * 17,
    ]
    texts = numbered(
        rng, [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )

    rows = to_tuples(
        remove_repeated_passages(
            create_documents_df(large_spark, texts), window, max_contexts
        )
    )
    actual = [(doc_id, words_of(text), *rest) for doc_id, text, *rest in sorted(rows)]
    assert actual == list(expected_rows(texts, window))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {
        1: "é b c d",
        2: " \tfirst\n\né  b\nc d last ",
        3: "É b c",
        4: "b\tc d",
        5: None,
    }
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, texts), min_words=3
    )
    expected = [
        (1, "é b c d"),
        (2, " \tfirst\n\nlast "),
        (3, "É b c"),
        (4, ""),
        (5, ""),
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
