"""64-bit SimHash document fingerprints and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
The bits are split into more blocks than the radius, so similar fingerprints match exactly on
several blocks. There is one sorted table for each combination of leading blocks.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_count, coalesce, col, lit

from wardlake.functions.columns import ColumnOrName, as_column
from wardlake.llm.batches import iter_text_slices
from wardlake.llm.corpus import (
    deduplicate_by_id,
    stage,
    staged,
    select_texts,
    sanitize_text,
)
from wardlake.llm.hashing import mix64
from wardlake.llm.simhash import (
    SimHashAccumulator,
    to_fingerprint_matrix,
    build_hamming_blocks,
    count_terms,
    hamming_distances,
)
from wardlake.llm.tiles import TILE_BYTES, TiledBlocks
from wardlake.llm.words import split_normalized_words
from wardlake.operators.joins import salted_join

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3

_LEADING_BLOCKS = 3
# A term's low four bits store its length. The product of these two caps must be a valid weight.
_LENGTH_MASK = 15
_MAX_LOG_COUNT = 8


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    words = split_normalized_words(texts)
    tagged_hashes = words.hashes() & ~_LENGTH_MASK | np.minimum(
        words.lengths, _LENGTH_MASK
    )
    terms, counts, bounds = count_terms(tagged_hashes, words.bounds)
    log_counts = np.minimum(1 + np.log(counts), _MAX_LOG_COUNT)
    weights = ((terms & _LENGTH_MASK) * log_counts).astype(np.int64)
    return SimHashAccumulator(weights, bounds).vote(mix64(terms))


def simhash(text: ColumnOrName) -> Column:
    """Return the SimHash fingerprint of the full text, or 0 if it is null or has no words.

    Each distinct normalized word is weighted by its length times 1 + ln(count). Long words are
    rare, so length is a proxy for inverse document frequency and a fingerprint depends only on its
    own text. Tied bits are set to 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.empty(len(texts), np.int64)
        for row_slice in iter_text_slices(texts):
            fingerprints[row_slice] = _compute_fingerprints(texts[row_slice])
        return pa.array(fingerprints)

    return arrow_udf(compute_simhash, "bigint")(sanitize_text(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return (
        1 - bit_count(as_column(left).bitwiseXOR(as_column(right))) / FINGERPRINT_BITS
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return a materialized table of doc_id and fingerprint, after :func:`deduplicate_by_id`."""
    texts = select_texts(deduplicate_by_id(docs))
    return stage(texts.select("doc_id", simhash("text").alias("fingerprint")))


class _HammingMatcher:
    def __init__(self, radius: int, items: pa.RecordBatch) -> None:
        self._radius = radius
        self._bits = to_fingerprint_matrix(items, ["fingerprint"])

    def candidates(self, item: int, others: np.ndarray) -> np.ndarray:
        return others[
            hamming_distances(self._bits[others], self._bits[item]) <= self._radius
        ]

    def matches(self, item: int, other: int) -> bool:
        return hamming_distances(self._bits[other], self._bits[item]) <= self._radius


def _table_keys(radius: int) -> list[Column]:
    """Return each table's leading blocks as a key; a radius of 3 gives 20 keys of about 32 bits."""
    if not 0 <= radius <= FINGERPRINT_BITS - _LEADING_BLOCKS:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS - _LEADING_BLOCKS}"
        )
    n_blocks = radius + _LEADING_BLOCKS
    bit_offsets = [
        FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)
    ]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bit_offsets)]
    key_masks = np.array(
        [sum(leading) for leading in combinations(block_masks, _LEADING_BLOCKS)],
        np.uint64,
    )
    return [
        col("fingerprint").bitwiseAND(mask)
        for mask in key_masks.view(np.int64).tolist()
    ]


def _deduplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    valid_rows = fingerprints.dropna(subset=["doc_id", "fingerprint"])
    return stage(valid_rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))


def _build_candidate_blocks(
    distinct_fingerprints: DataFrame, radius: int, tile_bytes: int
) -> TiledBlocks:
    members = build_hamming_blocks(
        distinct_fingerprints, ["fingerprint"], _table_keys(radius), radius
    )
    return TiledBlocks(
        stage(members.withColumn("weight", lit(FINGERPRINT_BITS // 8))),
        lambda ids: ids.join(distinct_fingerprints, "id"),
        partial(_HammingMatcher, radius),
        tile_bytes,
    )


@staged
def near_pairs(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return (a, b), a < b, for each pair of distinct fingerprints at most ``radius`` bits apart.

    Each fingerprint is represented by its smallest doc_id. Rows with a null are ignored.
    """
    return _build_candidate_blocks(
        _deduplicate_fingerprints(fingerprints), radius, tile_bytes
    ).pairs()


@staged
def near_groups(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Assign a near-duplicate group_id to each (doc_id, fingerprint) row.

    group_id is the smallest doc_id in the row's connected component, where edges link fingerprints
    at most ``radius`` bits apart, so identical fingerprints share a group. It is null for rows with
    a null fingerprint.
    """
    distinct_fingerprints = _deduplicate_fingerprints(fingerprints)
    grouped = distinct_fingerprints.join(
        _build_candidate_blocks(distinct_fingerprints, radius, tile_bytes).groups(),
        "id",
        "left",
    )
    group_ids = grouped.select(
        "fingerprint", coalesce("group_id", "id").alias("group_id")
    )
    rows = fingerprints.select("doc_id", "fingerprint")
    return salted_join(rows, group_ids, ["fingerprint"], "left").select(
        *rows.columns, "group_id"
    )
