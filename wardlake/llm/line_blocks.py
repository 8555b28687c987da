"""Candidate blocking for line deduplication, producing (block, id, n_words) rows.

The input lines (id, n_words, words) are a materialized table with ids assigned in storage order and
each word stored as a 32-bit hash. Three filters form blocks, all based on the pigeonhole principle:

- Each line's SimHash is split into bit blocks. Fingerprints whose Hamming distance is less than the
  number of bit blocks agree on at least one of them. This finds near-duplicates.
- An edit changes only the shingles that overlap it, so similar lines share a known minimum number
  of shingles, regardless of their Hamming distance. This adds every pair that SimHash misses.
- Lines from the same template pass both filters without being similar. Oversized blocks are
  therefore split again by their rarest words, since an edit changes only one word.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    count,
    monotonically_increasing_id,
)

from wardlake.llm.corpus import stage
from wardlake.llm.hashing import mix64
from wardlake.llm.ragged import counts_to_bounds, concat_ranges
from wardlake.llm.simhash import SimHashAccumulator, count_terms
from wardlake.llm.small_sets import from_bytes, build_small_set_neighbourhoods

_FINGERPRINT_PARTS = 4
_MIN_BLOCK_BITS = 32
# Extra bits per block beyond log2 of the line count, to keep random collisions rare.
_SPARE_BITS = 10
# Longer shingles are more selective, but fewer survive an edit. This affects only performance.
_SHINGLE_WORDS = 4
# Odd base of the polynomial hash over a shingle's words.
_POLYNOMIAL_BASE = 0x2545F4914F6CDD1D


def get_word_hashes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and per-line bounds for a batch of lines."""
    words, bounds = from_bytes(rows["words"], np.int32)
    return words.astype(np.int64), bounds


def _simhash_keys(blocks: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """SimHash each line's distinct words and split the bits round-robin into ``blocks`` keys."""
    terms, _, bounds = count_terms(*get_word_hashes(rows))
    accumulator = SimHashAccumulator(np.ones(len(terms), np.int64), bounds)
    bit_in_block = (
        np.arange(64 * _FINGERPRINT_PARTS) % blocks == np.arange(blocks)[:, None]
    )
    keys = np.tile(np.arange(blocks), (len(rows), 1))
    for masks in np.packbits(bit_in_block, axis=1, bitorder="little").view("<i8").T:
        terms = mix64(terms)
        keys = mix64(keys) + (accumulator.vote(terms)[:, None] & masks)
    return mix64(keys.ravel()), blocks * np.arange(len(rows) + 1)


def _phrases(width: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash each line's shingles, zero-padding the line so every word is in ``width`` shingles."""
    words, bounds = get_word_hashes(rows)
    counts = np.diff(bounds)
    bounds = counts_to_bounds(counts + width - 1)
    padded = np.zeros(bounds[-1] + width - 1, np.int64)
    padded[concat_ranges(bounds[:-1] + width - 1, counts)] = words
    shingles = padded[: bounds[-1]].copy()
    for offset in range(1, width):
        shingles *= _POLYNOMIAL_BASE
        shingles += padded[offset : offset + bounds[-1]]
    return mix64(shingles), bounds


def _min_shingle_overlap(width: int, edits_per_word: Fraction) -> Column:
    """Return the minimum number of shingles of this width that a line shares with any similar line.

    The longer line, with n words, has n + width - 1 shingles, and each edit changes at most
    ``width`` of them (Ukkonen, 1992). The bound grows with n, so each line can use its own length.
    """
    numerator, denominator = (1 - width * edits_per_word).as_integer_ratio()
    min_intact = ceil(col("n_words").cast("bigint") * numerator / denominator)
    return (min_intact + width - 1).alias("overlap")


def build_candidate_blocks(
    lines: DataFrame, edits_per_word: Fraction, exact: bool
) -> DataFrame:
    """Group lines whose SimHashes agree on a bit block into candidate blocks.

    If ``exact`` is set, every pair of similar lines is also guaranteed to share a block.
    """
    n_lines, total_words = lines.agg(count("*"), F.sum("n_words")).fillna(0).first()
    blocks = (
        64
        * _FINGERPRINT_PARTS
        // max(_MIN_BLOCK_BITS, n_lines.bit_length() + _SPARE_BITS)
    )
    width = max(
        (n for n in range(2, _SHINGLE_WORDS + 1) if n * edits_per_word < 1), default=1
    )
    assignments = build_small_set_neighbourhoods(
        lines.select("id", "words"),
        lines.select("id", "n_words", _min_shingle_overlap(width, edits_per_word)),
        n_lines,
        total=n_lines * blocks + (total_words + n_lines * (width - 1) if exact else 0),
        keys_of=partial(_simhash_keys, blocks),
        elements_of=partial(_phrases, width) if exact else None,
    )
    return assignments.select(col("leader").alias("block"), "id", "n_words")


def _hash_words_by_block(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = get_word_hashes(rows)
    return (
        mix64(words + np.repeat(mix64(rows["block"].to_numpy()), np.diff(bounds))),
        bounds,
    )


def split_by_rare_words(
    oversized_blocks: DataFrame, lines: DataFrame, edits_per_word: Fraction
) -> DataFrame:
    """Split the (block, id, n_words) rows of oversized blocks into sub-blocks with negative ids.

    Any two similar members still share a block. A member is dropped if it has more words unique to
    it within the block than the allowed number of edits.
    """
    id_columns = {"line": col("id"), "id": monotonically_increasing_id()}
    members = stage(oversized_blocks.join(lines, "id").withColumns(id_columns))
    word_sets = members.select("id", "block", "words")
    min_overlaps = members.select(
        "id", "line", "n_words", _min_shingle_overlap(1, edits_per_word)
    )
    n_members, total_words = members.agg(count("*"), F.sum("n_words")).first()
    assignments = build_small_set_neighbourhoods(
        word_sets, min_overlaps, n_members, total_words, _hash_words_by_block
    )
    return assignments.select(bitwise_not("leader"), "line", "n_words").toDF(
        "block", "id", "n_words"
    )
