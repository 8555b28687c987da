"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import product

import pytest

from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    generate_words,
    reference_connected_components,
    find_matching_pairs,
    numbered,
)
from tests.llm.test_text_kernels import levenshtein
from tests.support.tables import assert_rows_equal, to_tuples
from wardlake.llm import line_dedup
from wardlake.llm.line_dedup import remove_repeated_lines, repeated_lines
from wardlake.llm.tiles import TILE_BYTES, SweptBlocks


def reference_duplicate_lines(texts, min_similarity_pct=80):
    """Return the expected duplicate lines, using only word-level edit distance."""

    def is_similar(left, right):
        return 100 * levenshtein(left, right) <= (100 - min_similarity_pct) * max(
            len(left), len(right)
        )

    lines = {
        (doc_id, line_no): re.findall(r"\w+", line)
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    components = reference_connected_components(
        lines, find_matching_pairs(lines, is_similar)
    )
    return [
        (*line_key, *root_key)
        for line_key, root_key in components.items()
        if line_key != root_key
    ]


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 20_000])
def test_keeps_first_line_of_each_connected_component(large_spark, tile_bytes):
    rng = random.Random(1)
    lines = [" ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(100)]
    for size, copies in [(8, 10), (30, 20), (60, 60)]:
        words = generate_words(rng, size)
        lines += [
            " ".join(apply_random_edits(rng, words, rng.randint(0, 3)))
            for _ in range(copies)
        ]
        lines += [" ".join(rng.sample(words, size)) for _ in range(8)]
    rng.shuffle(lines)
    texts = numbered(
        rng, ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    )
    docs = create_documents_df(large_spark, texts)

    expected = reference_duplicate_lines(texts)
    assert len(expected) > 70
    assert_rows_equal(repeated_lines(docs, tile_bytes=tile_bytes), expected)


def test_removes_duplicate_lines_and_preserves_remaining_text(spark):
    long_line = " ".join(generate_words(random.Random(2), 300))
    texts = {
        1: f"Copyright 2023, Example!\n\n---\n{long_line}",
        2: f" own  line \r\ncopyright 2024 example\n\n---\n{long_line} more\nend\nEnd.",
        3: "COPYRIGHT 1999 EXAMPLE",
        4: " ".join(reversed(long_line.split())),
        5: None,
    }
    assert_rows_equal(
        remove_repeated_lines(create_documents_df(spark, texts)),
        [
            (1, texts[1], ()),
            (2, " own  line \r\n\n---\nend", (1, 4, 6)),
            (3, "", (0,)),
            (4, texts[4], ()),
            (5, None, ()),
        ],
    )


@pytest.mark.parametrize(
    ("words", "edits"),
    [(12, 1), (25, 1), (25, 2), (60, 3), (150, 1), (150, 3), (150, 8)],
)
def test_detects_most_near_duplicates_without_false_positives(spark, words, edits):
    rng = random.Random(3)
    originals = [generate_words(rng, words) for _ in range(200)]
    lines = [
        *originals,
        *(apply_random_edits(rng, original, edits) for original in originals),
    ]
    duplicates = to_tuples(
        repeated_lines(
            create_documents_df(spark, dict(enumerate(map(" ".join, lines))))
        )
    )
    assert len(duplicates) >= 0.9 * len(originals)
    assert all(
        doc_id == kept_doc_id + len(originals)
        for doc_id, _, kept_doc_id, _ in duplicates
    )


def test_detects_duplicates_with_added_prefix_and_suffix(spark):
    rng = random.Random(4)
    originals = [" ".join(generate_words(rng, 30)) for _ in range(200)]
    lines = [*originals, *(f"quote {line} unquote" for line in originals)]
    duplicates = to_tuples(
        repeated_lines(create_documents_df(spark, dict(enumerate(lines))))
    )
    assert len(duplicates) >= 0.98 * len(originals)
    assert all(
        doc_id == kept_doc_id + len(originals)
        for doc_id, _, kept_doc_id, _ in duplicates
    )


def test_matches_all_lines_at_similarity_threshold_and_none_below(spark):
    rng, lines, expected = random.Random(5), [], []
    for size in [5, 6, 9, 10, 14, 15, 30, 60, 150] * 3:
        for replacement, offset in product([["changed"], []], range(5)):
            # Evenly spaced edits are the worst case: they leave the fewest n-grams intact.
            words = [
                a + b
                for a, b in zip(
                    generate_words(rng, size), generate_words(rng, size, "bb")
                )
            ]
            at_threshold = list(words)
            for position in reversed(range(offset, size // 5 * 5, 5)):
                at_threshold[position : position + 1] = replacement
            below_threshold = ["other"] * (size // 5 + 1) + words[size // 5 + 1 :]
            expected.append((len(lines) + 1, 0, len(lines), 0))
            lines += [*rng.sample([words, at_threshold], 2), below_threshold]
    docs = create_documents_df(spark, dict(enumerate(map(" ".join, lines))))
    assert_rows_equal(repeated_lines(docs), expected)


@pytest.mark.parametrize("percent", [50, 60, 80, 85, 90, 100])
def test_matches_edit_distance_reference_across_thresholds(spark, percent):
    rng, lines = random.Random(6), []
    for size in range(1, 31):
        for words in generate_words(rng, size), rng.choices(
            generate_words(rng, 3), k=size
        ):
            lines += [
                words,
                apply_random_edits(
                    rng, words, min(size * (100 - percent) // 100 + 1, size - 1)
                ),
            ]
            lines += [apply_random_edits(rng, words, size * (100 - percent) // 100)]
    texts = numbered(rng, map(" ".join, lines))
    duplicates_df = repeated_lines(create_documents_df(spark, texts), percent / 100)
    assert_rows_equal(duplicates_df, reference_duplicate_lines(texts, percent))


def test_simhash_only_mode_detects_most_near_duplicates_without_false_positives(spark):
    rng = random.Random(7)
    originals = [generate_words(rng, 150) for _ in range(200)]
    lines = [
        *originals,
        *(apply_random_edits(rng, original, 1) for original in originals),
    ]
    lines += [rng.sample(original, 150) for original in originals]
    docs = create_documents_df(spark, dict(enumerate(map(" ".join, lines))))
    duplicates = to_tuples(repeated_lines(docs, exact=False))
    assert len(duplicates) >= 0.95 * len(originals)
    assert all(
        doc_id == kept_doc_id + len(originals) < 400
        for doc_id, _, kept_doc_id, _ in duplicates
    )


def test_blocking_limits_candidate_pairs_for_templated_lines(spark, monkeypatch):
    rng, pair_counts = random.Random(8), []
    template = generate_words(rng, 8, "cc")
    suffixes = [
        ["".join(rng.choices("abcdefghij", k=5)) for _ in range(4)] for _ in range(5000)
    ]
    edited_suffixes = [
        [*suffix[:2], "changed", "twice" + suffix[0]] for suffix in suffixes[:50]
    ]
    lines = [" ".join(template + suffix) for suffix in suffixes + edited_suffixes]

    def spy_swept_blocks(members_df, *args):
        pair_counts.extend(
            members_df.groupBy("block").count().selectExpr("sum(count * count)").first()
        )
        return SweptBlocks(members_df, *args)

    monkeypatch.setattr(line_dedup, "SweptBlocks", spy_swept_blocks)
    duplicates = set(
        to_tuples(repeated_lines(create_documents_df(spark, dict(enumerate(lines)))))
    )
    assert duplicates >= {
        (len(suffixes) + i, 0, i, 0) for i in range(len(edited_suffixes))
    }
    assert all(
        levenshtein(lines[a].split(), lines[b].split()) <= 2
        for a, _, b, _ in duplicates
    )
    assert pair_counts[0] < len(lines) ** 2 / 100


def test_lines_sharing_high_frequency_ngram_form_one_component(spark):
    rng = random.Random(9)
    common_prefix = generate_words(rng, 38)
    lines = [
        [*common_prefix, "".join(rng.choices("abcdefghij", k=12))]
        for _ in range(40_000)
    ]
    texts = {n: "\n".join(map(" ".join, lines[n::400])) for n in range(400)}
    duplicates_df = repeated_lines(create_documents_df(spark, texts))
    assert_rows_equal(
        duplicates_df.groupBy("kept_doc_id", "kept_line_no").count(),
        [(0, 0, len(lines) - 1)],
    )
