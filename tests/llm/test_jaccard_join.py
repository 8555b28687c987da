"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    reference_connected_components,
    find_matching_pairs,
    numbered,
    words_of,
)
from tests.support.tables import assert_rows_equal
from wardlake.llm import neighbourhoods
from wardlake.llm.jaccard_join import BitmapMatcher, similar_groups, find_similar_pairs
from wardlake.llm.tiles import TILE_BYTES


def build_shingles(text, width=5):
    words = [word.encode().lower() for word in words_of(text)]
    num_shingles = max(len(words) - width + 1, 1) if words else 0
    return frozenset(
        tuple(words[start : start + width]) for start in range(num_shingles)
    )


def reference_similar_pairs(shingle_sets, threshold_percent=75):
    return find_matching_pairs(
        shingle_sets,
        lambda a, b: a and 100 * len(a & b) >= threshold_percent * len(a | b),
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    shared_prefix = generate_words(rng, 60)
    chained_words = generate_words(rng, 130)
    word_lists = [
        [*shared_prefix, *generate_words(rng, rng.randint(0, 40))] for _ in range(90)
    ]
    for size in (9, 33, 68, 260):
        words = generate_words(rng, size)
        word_lists += [
            apply_random_edits(rng, words, rng.randint(0, 1 + size // 25))
            for _ in range(40)
        ]
    for _ in range(40):
        word_lists.append(chained_words := apply_random_edits(rng, chained_words, 3))
    return numbered(
        rng, [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize(
    ("percent", "width", "tile_bytes", "sample_one_in"),
    [(75, 5, TILE_BYTES, 100), (75, 5, 30_000, 2), (50, 2, 60_000, 3)],
)
def test_connected_components_match_reference(
    large_spark, texts, monkeypatch, percent, width, tile_bytes, sample_one_in
):
    monkeypatch.setattr(neighbourhoods, "_SAMPLE_ONE_IN", sample_one_in)
    shingle_sets = {
        doc_id: build_shingles(text, width) for doc_id, text in texts.items()
    }
    component_ids = reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets, percent)
    )
    result = similar_groups(
        create_documents_df(large_spark, texts), percent / 100, width, tile_bytes
    )
    assert_rows_equal(
        result,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    min_ids = {
        shingle_sets[doc_id]: doc_id
        for doc_id in sorted(shingle_sets, reverse=True)
        if shingle_sets[doc_id]
    }
    pairs, membership = find_similar_pairs(
        create_documents_df(spark, texts), tile_bytes=50_000
    )
    assert_rows_equal(
        pairs,
        reference_similar_pairs(
            {doc_id: shingles for shingles, doc_id in min_ids.items()}
        ),
    )
    assert_rows_equal(
        membership,
        [
            (n, len(shingles), min_ids.get(shingles, n))
            for n, shingles in shingle_sets.items()
        ],
    )


def test_pair_exactly_at_threshold_matches_across_size_bands(spark):
    words = [f"w{i}" for i in range(20)]
    texts = {
        1: " ".join(words),
        2: " ".join(words[:16]).upper(),
        3: " ".join(words[5:]),
    }
    assert_rows_equal(
        similar_groups(create_documents_df(spark, texts)),
        [(1, 16, 1), (2, 12, 1), (3, 11, 3)],
    )


def test_bitmap_filter_prunes_sets_slightly_below_threshold():
    elements = np.random.default_rng(5).integers(-(2**63), 2**63, 2000)
    shingle_sets = [
        np.sort(elements[offset : offset + 700]) for offset in (0, 100, 160, 700)
    ]
    matcher = BitmapMatcher(Fraction(3, 4), pa.record_batch({"shingles": shingle_sets}))
    assert matcher.candidates(0, np.array([1, 2, 3])).tolist() == [1]
    assert matcher.matches(0, 1) and not matcher.matches(0, 2)
