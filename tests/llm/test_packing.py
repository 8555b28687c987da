"""Test bin completion against exhaustive search, and packed sequences against tokenizer output."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    numbered,
    generate_text,
)
from tests.support.tables import table, to_tuples
from wardlake.llm.bin_completion import (
    ItemInventory,
    best_fit_decreasing,
    solve_bin_packing,
    waste_lower_bound,
)
from wardlake.llm.packing import SHARD_PIECES, pack_documents, assemble_sequences


def optimal_bin_count(items, capacity):
    """Return the minimum number of bins, using dynamic programming over item subsets."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(items)):
        prev_states = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(items)
            if subset >> n & 1
        ]
        best.append(
            min(
                (bins, used + size) if used + size <= capacity else (bins + 1, size)
                for bins, used, size in prev_states
            )
        )
    return best[-1][0]


def test_completed_search_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(11), 0
    for _ in range(600):
        capacity = rng.choice([12, 30, 100])
        min_size, max_size = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        items = [rng.randint(min_size, max_size) for _ in range(rng.randint(0, 11))]
        bins = solve_bin_packing(items, capacity, steps=10**6)
        assert Counter(chain(*bins)) == Counter(items)
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert len(bins) == optimal_bin_count(items, capacity)
        assert waste_lower_bound(ItemInventory(items), capacity) <= len(
            bins
        ) * capacity - sum(items)
        num_improved += len(bins) < len(
            best_fit_decreasing(ItemInventory(items), capacity)
        )
    assert num_improved >= 10


def test_search_returns_incumbent_when_step_limit_is_reached():
    items = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    solutions = [solve_bin_packing(items, 100, steps) for steps in (0, 1500, 10**5)]
    assert all(Counter(chain(*bins)) == Counter(items) for bins in solutions)
    assert 110 == len(solutions[0]) > len(solutions[1]) >= len(solutions[2]) == 90


@pytest.mark.parametrize("shard_pieces", [SHARD_PIECES, 500])
def test_sequences_contain_each_token_once_with_high_utilization(
    large_spark, vocabulary, ids_of, shard_pieces
):
    rng, capacity = random.Random(12), 128
    boundary_texts = [" a" * (size - 1) for size in (127, 128, 129, 256)]
    random_texts = [generate_text(rng, rng.randint(1, 9)) for _ in range(400)]
    texts = numbered(rng, [*EDGE_CASE_TEXTS, *boundary_texts, *random_texts])
    pieces = pack_documents(
        create_documents_df(large_spark, texts), vocabulary, capacity, shard_pieces
    )

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for doc_id, piece, start, length, ids, sequence_id, offset in sorted(
        to_tuples(pieces)
    ):
        assert (start, 4 * length) == (
            sum(map(len, by_document[doc_id])) // 4,
            len(ids),
        )
        assert piece == len(by_document[doc_id]) and (piece == 0 or length == capacity)
        by_document[doc_id].append(ids)
        by_sequence[sequence_id].append((offset, length, doc_id, ids))
    for doc_id, text in texts.items():
        assert np.frombuffer(b"".join(by_document[doc_id]), "<u4").tolist() == ids_of(
            text
        )

    sequences = to_tuples(assemble_sequences(pieces))
    for sequence_id, *content in sequences:
        offsets, lengths, doc_ids, ids = zip(*sorted(by_sequence[sequence_id]))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
        assert content == [b"".join(ids), doc_ids, offsets]
    assert sum(map(len, map(ids_of, texts.values()))) > 0.97 * capacity * len(sequences)


def test_packs_every_duplicate_row(spark, vocabulary):
    docs = table(
        spark, "doc_id BIGINT, text STRING", [(1, "a b c")] * 5 + [(None, "a b c")]
    )
    pieces = to_tuples(
        pack_documents(docs, vocabulary, capacity=8).select("doc_id", "sequence_id")
    )
    assert Counter(doc_id for doc_id, _ in pieces) == {1: 5, None: 1}
    assert len({sequence_id for _, sequence_id in pieces}) == 3
