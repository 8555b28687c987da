"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The distinct sets are compared in tiles of similar
size, where the Hamming distance between two hashed bitmaps gives an upper bound on the overlap
(Sandes, Teodoro and Melo, "Bitmap filter", 2020) before the sorted shingle arrays are intersected.

Comparing all tiles of a size band would take quadratic time. The bands are therefore formed within
the neighbourhoods of :mod:`wardlake.llm.neighbourhoods`, which introduce no false negatives.
"""

import hashlib
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    log2,
    sequence,
    xxhash64,
)

from wardlake.llm.batches import Columns, map_text_chunks
from wardlake.llm.corpus import (
    deduplicate_by_id,
    join_texts,
    stage,
    staged,
    select_texts,
)
from wardlake.llm.hashing import RollingHasher, parity_bitmaps
from wardlake.llm.neighbourhoods import build_neighbourhoods
from wardlake.llm.ragged import (
    counts_to_bounds,
    from_lists,
    parent_indices,
    concat_ranges,
    run_bounds,
    to_lists,
)
from wardlake.llm.simhash import hamming_distances
from wardlake.llm.tiles import TILE_BYTES, TiledBlocks
from wardlake.llm.words import split_words
from wardlake.operators.joins import salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.75


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and their bounds."""
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = RollingHasher(words.hashes()).between(
        starts, starts + np.repeat(widths, counts)
    )
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    distinct_bounds = run_bounds(parent_indices(counts), shingles)
    return shingles[distinct_bounds[:-1]], np.searchsorted(distinct_bounds, bounds)


def _compute_profiles(width: int, chunk: pa.RecordBatch) -> Columns:
    shingles, bounds = _shingle_sets(width, chunk["text"])
    digests = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(bounds)
    ]
    return {"doc_id": chunk["doc_id"], "n_shingles": np.diff(bounds), "digest": digests}


def _load_shingle_sets(texts: DataFrame, width: int, ids: DataFrame) -> DataFrame:
    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        return {
            "id": chunk["doc_id"],
            "shingles": to_lists(*_shingle_sets(width, chunk["text"])),
        }

    selected_texts = join_texts(texts, ids.toDF("doc_id"), "left_semi")
    return map_text_chunks(
        selected_texts, compute_shingles, "id BIGINT, shingles ARRAY<BIGINT>"
    )


class BitmapMatcher:
    """Matches sets with a size filter, then a bitmap filter, and finally an exact intersection."""

    def __init__(self, threshold: Fraction, items: pa.RecordBatch) -> None:
        self._above, self._below = threshold.as_integer_ratio()
        self._shingles, self._bounds = from_lists(items["shingles"])
        self._sizes = np.diff(self._bounds)
        self._bitmaps = parity_bitmaps(self._shingles, self._bounds)

    def _suffices(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return self._below * overlap >= self._above * (size_sums - overlap)

    def candidates(self, item: int, others: np.ndarray) -> np.ndarray:
        """Return the sets whose upper bound on the overlap with ``item`` meets the threshold."""
        size = self._sizes[item]
        sizes = self._sizes[others]
        others = others[self._suffices(np.minimum(size, sizes), size + sizes)]
        size_sums = size + self._sizes[others]
        distances = hamming_distances(self._bitmaps[others], self._bitmaps[item])
        is_candidate = self._suffices((size_sums - distances) // 2, size_sums)
        return others[is_candidate][np.argsort(distances[is_candidate])]

    def matches(self, item: int, other: int) -> bool:
        """Return whether the exact Jaccard similarity of two sorted sets meets the threshold."""
        left, right = (
            self._shingles[self._bounds[k] : self._bounds[k + 1]] for k in (item, other)
        )
        overlap = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return self._suffices(overlap, len(left) + len(right))


class _JaccardJoin:
    """Holds the document ``profiles``, distinct shingle ``sets`` and candidate ``blocks``."""

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, tile_bytes: int
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle at least one word"
            )
        ratio = Fraction(threshold).limit_denominator()
        texts = select_texts(deduplicate_by_id(docs))
        schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY"
        self.profiles = stage(
            map_text_chunks(texts, partial(_compute_profiles, width), schema)
        )
        size = col("n_shingles")
        non_empty = self.profiles.filter(size > 0)
        self.sets = stage(
            non_empty.groupBy("digest", size).agg(F.min("doc_id").alias("id"))
        )

        total_shingles = self.profiles.agg(F.sum(size)).first()[0] or 0
        sizes = self.sets.select("id", size.alias("size"))
        assignments = build_neighbourhoods(
            texts, partial(_shingle_sets, width), sizes, total_shingles, ratio
        )
        # Bands are log2 size buckets. Replicate each set from its own band up to that of its
        # largest possible match.
        max_match_size = col("size") * ratio.denominator / ratio.numerator
        bands = sequence(floor(log2("size")), floor(log2(max_match_size)))
        members = assignments.withColumn("band", explode(bands)).select(
            xxhash64("leader", "band").alias("block"),
            "id",
            (8 * col("size")).alias("weight"),
        )
        load_sets = partial(_load_shingle_sets, texts, width)
        make_matcher = partial(BitmapMatcher, ratio)
        self.blocks = TiledBlocks(stage(members), load_sets, make_matcher, tile_bytes)

    def per_document(self, per_set: DataFrame, column: str) -> DataFrame:
        """Join a per-set column onto the documents; those without shingles use their doc_id."""
        joined = salted_join(
            self.profiles, per_set.select("digest", column), ["digest"], "left"
        )
        return joined.select(
            "doc_id", "n_shingles", coalesce(column, "doc_id").alias(column)
        )


@staged
def similar_groups(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id per document, after :func:`deduplicate_by_id`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    yields a single shingle of all its words. A null text, or one without words, has no shingles and
    matches nothing. Two documents match if intersection / union >= ``threshold``, and component_id
    is the minimum doc_id in their connected component. Shingles are compared as 64-bit hashes.
    """
    join = _JaccardJoin(docs, threshold, shingle_words, tile_bytes)
    grouped = join.sets.join(join.blocks.groups(), "id", "left")
    components = grouped.withColumn("component_id", coalesce("group_id", "id"))
    return join.per_document(components, "component_id")


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_bytes: int = TILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs (a, b) of distinct sets, and (doc_id, n_shingles, set_id) rows.

    Matching is as in :func:`similar_groups`. A set's id is the minimum doc_id among the documents
    with that set, and a < b.
    """
    join = _JaccardJoin(docs, threshold, shingle_words, tile_bytes)
    membership = join.per_document(
        join.sets.withColumnRenamed("id", "set_id"), "set_id"
    )
    return join.blocks.pairs(), membership
