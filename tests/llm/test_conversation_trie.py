"""Test the prefix trie against a brute-force reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.support.tables import assert_rows_equal, table
from wardlake.llm import conversation_trie
from wardlake.llm.conversation_trie import build_trie

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def reference_trie(rows, empty_conv_ids=()):
    """Return the expected trie nodes and the terminal node of each conversation."""
    paths = {conv_id: () for conv_id in empty_conv_ids}
    turns = [
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(turns):
        paths[conv_id] = (*paths.get(conv_id, ()), (role, text))
    ids_by_prefix = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = {
        p: sum(1 for other in ids_by_prefix if other and other[:-1] == p)
        for p in ids_by_prefix
    }
    byte_sizes = {p: len(p[-1][1].encode()) if p else 0 for p in ids_by_prefix}

    nodes = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        node_keys = (
            min(ids),
            len(prefix),
            min(ids_by_prefix[prefix[:-1]]) if prefix else None,
        )
        counts = (
            len(ids),
            sum(paths[c] == prefix for c in ids),
            child_counts[prefix],
            byte_sizes[prefix],
        )
        saved_bytes = sum(
            (len(ids_by_prefix[node]) - 1) * byte_sizes[node] for node in subtree
        )
        nodes.append(
            (
                *node_keys,
                *counts,
                sum(not child_counts[node] for node in subtree),
                saved_bytes,
            )
        )
    return nodes, [
        (c, min(ids_by_prefix[path]), len(path)) for c, path in paths.items()
    ]


def assert_trie(trie, rows, empty_conv_ids=()):
    for actual, expected in zip(trie, reference_trie(rows, empty_conv_ids)):
        assert_rows_equal(actual, expected)


def generate_branching_conversations(rng):
    """Generate conversations that branch from, truncate or duplicate earlier ones at any depth."""
    paths = [[]]
    for _ in range(90):
        prefix = rng.choice(paths)[: rng.randint(0, 20)]
        num_new_turns = rng.choice([0, 0, 1, 2, 5, 11])
        paths.append(
            prefix
            + [
                (rng.choice("uv"), "é" * rng.randint(0, 2))
                for _ in range(num_new_turns)
            ]
        )
    ids = rng.sample([-(2**63), 2**63 - 1, *range(-9, 80)], len(paths))
    return [
        (c, 3 * n - 7, *turn)
        for c, path in zip(ids, paths)
        for n, turn in enumerate(path)
    ]


@pytest.mark.parametrize("block_turns", [1, 4, 64])
def test_trie_matches_reference_for_any_block_size(spark, block_turns):
    rows = generate_branching_conversations(random.Random(block_turns))
    assert_trie(
        build_trie(table(spark, TURN_SCHEMA, rows), block_turns=block_turns), rows
    )


def test_conversation_can_span_multiple_tasks(large_spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_STRETCH", 2)
    rows = generate_branching_conversations(random.Random(5))
    assert_trie(build_trie(table(large_spark, TURN_SCHEMA, rows), block_turns=3), rows)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 300_000
    rows = [
        *[
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, None, None, None),
            (1, 0, "bot", "z"),
        ],
        *[(2, 1, "", ""), (2, 2, "bot", "z"), (2, 3, "user", "a"), (2, 3, "user", "a")],
        *[
            (3, None, "user", "b"),
            (3, None, "user", "a"),
            (4, 0, "user", "a"),
            (5, 0, "use", "ra"),
        ],
        *[
            (6, 0, "user", long_text + "1"),
            (7, 0, "user", long_text + "2"),
            (8, 9, "user", long_text + "2"),
        ],
        (None, 0, "user", "nobody's"),
    ]
    conflicting_cols = dict.fromkeys(
        ["depth", "key", "place", "stretch", "digest"], lit("mine")
    )
    conv_ids_df = table(spark, "conv_id BIGINT", [(0,), (0,), (1,), (None,)])
    assert_trie(
        build_trie(
            table(spark, TURN_SCHEMA, rows).withColumns(conflicting_cols), conv_ids_df
        ),
        rows,
        [0],
    )


def test_empty_input_returns_empty_trie(spark):
    assert_trie(build_trie(table(spark, TURN_SCHEMA, [])), [])
