"""Test SimHash fingerprints, and check near-duplicate search against an all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import avg

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    reference_connected_components,
    find_matching_pairs,
)
from tests.llm.plain import reference_simhash
from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    near_groups,
    near_pairs,
    simhash,
)
from wardlake.llm.tiles import TILE_BYTES


def test_fingerprints_depend_only_on_normalised_words(spark):
    texts = {
        1: "Some words, here.",
        2: "here some\nWORDS",
        3: "other",
        4: None,
        5: "",
        6: "?!",
    }
    result = dict(to_tuples(fingerprint_documents(create_documents_df(spark, texts))))
    assert result[1] == result[2] != result[3]
    assert result[4] == result[5] == result[6] == 0


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(40):
        words = generate_words(rng, 400)
        variants = [
            words,
            apply_random_edits(rng, words, 3),
            apply_random_edits(rng, words, 120),
            generate_words(rng, 400),
        ]
        rows += [
            (kind, " ".join(words), " ".join(variant))
            for kind, variant in enumerate(variants)
        ]
    pairs = table(spark, "kind INT, one STRING, other STRING", rows)
    similarities = pairs.select(
        "kind",
        fingerprint_similarity(simhash("one"), simhash("other")).alias("likeness"),
    )
    means = similarities.groupBy("kind").agg(avg("likeness"))
    identical, lightly_edited, heavily_edited, unrelated = (
        mean for _, mean in sorted(to_tuples(means))
    )
    assert 1 == identical > lightly_edited > 0.94 > heavily_edited > 0.7 > unrelated


@pytest.mark.parametrize(
    ("radius", "tile_bytes"), [(3, TILE_BYTES), (5, 30_000), (0, TILE_BYTES)]
)
def test_block_tables_find_all_fingerprints_within_hamming_radius(
    large_spark, radius, tile_bytes
):
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(100)]
    for centre in [0, 2**63, *values[:4]]:
        for _ in range(50):
            flipped_bits = rng.sample(range(64), rng.randint(0, 6))
            values.append(centre ^ sum(1 << bit for bit in flipped_bits))
    rng.shuffle(values)
    fingerprints = {doc_id: value - 2**63 for doc_id, value in enumerate(values)}
    df = table(
        large_spark,
        "doc_id BIGINT, fingerprint BIGINT",
        [*fingerprints.items(), (-1, None)],
    )

    edges = find_matching_pairs(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, value, component_ids[doc_id]) for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(
        near_groups(df, radius, tile_bytes), [*expected, (-1, None, None)]
    )
    representative_ids = {values.index(value) for value in values}
    assert_rows_equal(
        near_pairs(df, radius, tile_bytes), filter(representative_ids.issuperset, edges)
    )


def test_fingerprints_match_reference_simhash(spark):
    rng = random.Random(31)
    texts = [
        " ".join(generate_words(rng, 3**n, lang)).title()
        for n in range(8)
        for lang in ("bb", "cc")
    ]
    texts = dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, "word " * 2000 + "pair", "tied vote"])
    )
    result = fingerprint_documents(create_documents_df(spark, texts))
    assert_rows_equal(
        result, [(doc_id, reference_simhash(text)) for doc_id, text in texts.items()]
    )
