"""SimHash (Charikar, 2002) and blocking for near-duplicate search by Hamming distance."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, xxhash64

from wardlake.llm.batches import Batches, Columns, coalesce_batches, map_batches
from wardlake.llm.ragged import (
    counts_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
    segment_sums,
)

MAX_WEIGHT = 127

_BYTE_LSB_MASK = 0x0101010101010101
_PREFILTER_BYTES = 1 << 23
_MAX_PREFILTER_BLOCK_SIZE = 1 << 12


def count_terms(
    terms: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct terms, truncated to 32 bits, with their counts and bounds."""
    keys, counts = np.unique(
        parent_indices(np.diff(bounds)) << 32 | terms & 0xFFFFFFFF, return_counts=True
    )
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(bounds)) << 32),
    )


class SimHashAccumulator:
    """Computes 64-bit SimHashes for many texts, with integer term weights up to ``MAX_WEIGHT``.

    Eight bit positions are summed at once, one in each byte of a 64-bit integer. Terms are split
    into segments short enough that no byte overflows.
    """

    def __init__(self, weights: np.ndarray, bounds: np.ndarray) -> None:
        cum_weights = counts_to_bounds(weights)
        capacity = 256 - weights.max(initial=1)
        weight_before_last = (
            cum_weights[np.maximum(bounds[1:] - 1, bounds[:-1])]
            - cum_weights[bounds[:-1]]
        )
        extra_segments = weight_before_last // capacity
        self._has_terms = np.diff(bounds) > 0
        segment_indices = concat_ranges(0, self._has_terms + extra_segments)
        split_points = (
            np.repeat(cum_weights[bounds[:-1]], self._has_terms + extra_segments)
            + capacity * segment_indices
        )
        self._stretches = np.searchsorted(cum_weights, split_points)
        self._is_first = segment_indices == 0
        self._further_bounds = counts_to_bounds(extra_segments)
        self._weights = weights
        self._halves = np.diff(cum_weights[bounds]).astype(np.int32) // 2

    def vote(self, hashes: np.ndarray) -> np.ndarray:
        """Return each text's SimHash: the bitwise weighted majority of its term hashes (ties are 0)."""
        packed_sums = np.empty((len(self._stretches), 8), "<i8")
        votes = np.empty_like(hashes)
        is_weighted = (self._weights != 1).any()
        for bit in range(8):
            np.right_shift(hashes, bit, out=votes)
            votes &= _BYTE_LSB_MASK
            if is_weighted:
                votes *= self._weights
            packed_sums[:, bit] = np.add.reduceat(votes, self._stretches)
        bit_weights = segment_sums(
            packed_sums[~self._is_first].view(np.uint8), self._further_bounds, np.int32
        )
        bit_weights[self._has_terms] += packed_sums[self._is_first].view(np.uint8)
        is_set = (
            (bit_weights > self._halves[:, None]).reshape(-1, 8, 8).transpose(0, 2, 1)
        )
        return np.packbits(is_set, bitorder="little").view("<i8")


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distances between rows of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int64)


def to_fingerprint_matrix(
    batch: pa.RecordBatch, part_cols: Sequence[str]
) -> np.ndarray:
    """Stack the 64-bit columns ``part_cols`` into a matrix with one fingerprint per row."""
    return np.stack([batch[name].to_numpy() for name in part_cols], axis=1)


def _prefilter_candidates(
    batch: pa.RecordBatch, part_cols: Sequence[str], max_distance: int
) -> Columns:
    """Keep rows that may have a near duplicate with the same key. Input must be sorted by key."""
    keys = batch["key"].to_numpy()
    ids = batch["id"].to_numpy()
    bits = to_fingerprint_matrix(batch, part_cols)
    block_sizes = np.diff(run_bounds(keys))
    # The first and last blocks may span batches. Like large blocks, they pass through unfiltered
    # to the tiled comparison.
    can_prefilter = block_sizes <= _MAX_PREFILTER_BLOCK_SIZE
    can_prefilter[[0, -1]] = False
    is_prefiltered = np.repeat(can_prefilter, block_sizes)

    is_candidate = ~is_prefiltered
    left = np.flatnonzero(is_prefiltered)
    lag = 1
    while len(left := left[keys[left] == keys[left + lag]]):
        matches = left[hamming_distances(bits[left], bits[left + lag]) <= max_distance]
        is_candidate[matches] = is_candidate[matches + lag] = True
        lag += 1

    keys, ids = keys[is_candidate], ids[is_candidate]
    block_bounds = run_bounds(keys)
    # Label each filtered block by its minimum id so it merges with its duplicates in other tables.
    min_ids = np.repeat(
        np.minimum.reduceat(ids, block_bounds[:-1]), np.diff(block_bounds)
    )
    return {"block": np.where(is_prefiltered[is_candidate], min_ids, keys), "id": ids}


def build_hamming_blocks(
    fingerprints_df: DataFrame,
    part_cols: Sequence[str],
    keys: Sequence[Column],
    max_distance: int,
) -> DataFrame:
    """Return (block, id) rows such that near duplicates with an equal key share a block.

    Each blocking key produces one sorted table of all fingerprints. Range partitioning by key and
    id spreads a hot key over many tasks, and nearly all fingerprints without a match are filtered
    out within their partition.
    """
    table_keys = array(
        *(xxhash64(lit(table_index), key) for table_index, key in enumerate(keys))
    )
    keyed_df = fingerprints_df.select(
        explode(table_keys).alias("key"), "id", *part_cols
    )
    sorted_df = keyed_df.repartitionByRange("key", "id").sortWithinPartitions("key")

    def prefilter(batches: Batches) -> Iterator[Columns]:
        return (
            _prefilter_candidates(batch, part_cols, max_distance)
            for batch in coalesce_batches(batches, _PREFILTER_BYTES)
        )

    return map_batches(sorted_df, prefilter, "block BIGINT, id BIGINT").distinct()
