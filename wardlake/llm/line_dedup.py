"""Exact and near-duplicate line removal across a corpus.

Lines are normalised, and identical ones are deduplicated to a single *variant*. Variants become
candidate pairs if their SimHashes share a block of bits, and an additional exact filter adds the
pairs that SimHash misses; see :mod:`wardlake.llm.line_blocks`. Candidates are verified by edit
similarity, and each connected component keeps its first occurrence. The result is equivalent to an
all-pairs comparison.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl2,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlake.llm.batches import Batches, Columns, map_batches, chunk_by_text_size
from wardlake.llm.corpus import (
    join_documents,
    deduplicate_by_id,
    stage,
    staged,
    select_texts,
)
from wardlake.llm.edit_distance import are_within_distance
from wardlake.llm.hashing import count_sketches, mix64, parity_bitmaps
from wardlake.llm.line_blocks import (
    build_candidate_blocks,
    split_by_rare_words,
    get_word_hashes,
)
from wardlake.llm.ragged import (
    counts_to_bounds,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from wardlake.llm.simhash import hamming_distances
from wardlake.llm.small_sets import to_bytes
from wardlake.llm.tiles import TILE_BYTES, SweptBlocks, max_items_per_tile
from wardlake.llm.words import split_normalized_words
from wardlake.operators.joins import SkewedRows, lookup_join, salted_join
from wardlake.operators.keys import stack
from wardlake.runtime.scratch import write_scratch_folder

MIN_SIMILARITY = 0.8

# Two order-sensitive hashes of a line's words.
_DIGEST_COLUMNS = ("digest", "second_digest")
# Word bitmaps are cheap to compare, but long or repetitive lines need the count sketches.
_BITMAP_WIDTH = 2
_SKETCH_WIDTH = 256
# Hashes do not benefit from dictionary encoding or compression.
_HASH_WRITE_OPTIONS = {"compression": "none", "parquet.enable.dictionary": False}
_MAX_CACHED_DIGESTS = 1 << 20
_MATCH_BATCH_WORDS = 1 << 20


def _mark_unseen_digests(digests: np.ndarray, seen: set[int]) -> np.ndarray:
    """Return a mask of the digests this task has not seen yet.

    The ``seen`` cache is cleared when full, which only causes some redundant work downstream.
    """
    if len(seen) > _MAX_CACHED_DIGESTS:
        seen.clear()
    is_new = np.zeros(len(digests), bool)
    for row, digest in enumerate(digests.tolist()):
        if digest not in seen:
            is_new[row] = True
            seen.add(digest)
    return is_new


def _hash_lines(chunk: pa.RecordBatch, seen: set[int]) -> Columns:
    lines = pc.split_pattern(chunk["text"], "\n")
    line_counts = lines.value_lengths().to_numpy()
    words = split_normalized_words(lines.flatten())
    hashes = words.hashes()
    has_words = words.counts > 0
    positional_hashes = mix64(hashes + concat_ranges(0, words.counts))
    bounds = counts_to_bounds(words.counts[has_words])
    digests = segment_sums(positional_hashes, bounds)
    packed_hashes = to_bytes(hashes.astype(np.int32), bounds)
    return {
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), line_counts)[has_words],
        "line_no": concat_ranges(0, line_counts)[has_words],
        "n_words": np.diff(bounds),
        "digest": digests,
        "second_digest": segment_sums(mix64(positional_hashes), bounds),
        "words": pc.if_else(_mark_unseen_digests(digests, seen), packed_hashes, None),
    }


def _stage_line_hashes(texts: DataFrame) -> DataFrame:
    """Materialise the id, position and digests of every line that contains a letter or digit.

    One line per digest pair is flagged ``is_variant`` and stores its word hashes in ``words``, so
    later steps do not need the texts. Only one copy per task is a candidate for that flag; the
    other copies are salted to avoid skew.
    """

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        return map(partial(_hash_lines, seen=set()), chunk_by_text_size(batches))

    digest_schema = "digest BIGINT, second_digest BIGINT"
    schema = f"doc_id BIGINT, line_no INT, n_words INT, {digest_schema}, words BINARY"
    salt = when(isnull("words"), F.hash("doc_id", "line_no"))
    rank = row_number().over(
        Window.partitionBy(*_DIGEST_COLUMNS, salt).orderBy("doc_id", "line_no")
    )
    # Sort so that a retried task picks the same copies and shuffles them to the same partitions.
    lines = (
        map_batches(texts.sortWithinPartitions("doc_id"), hash_partition, schema)
        .withColumn("is_variant", isnotnull("words") & (rank == 1))
        .withColumn("words", when(col("is_variant"), col("words")))
        .withColumn("id", monotonically_increasing_id())
    )
    path = write_scratch_folder(
        texts.sparkSession, lines.write.options(**_HASH_WRITE_OPTIONS).parquet
    )
    return texts.sparkSession.read.schema(lines.schema).parquet(path)


class _EditDistanceMatcher:
    def __init__(self, edits_per_word: Fraction, items: pa.RecordBatch) -> None:
        self._edits, self._per_words = edits_per_word.as_integer_ratio()
        self._words, self._bounds = get_word_hashes(items)
        self._sizes = np.diff(self._bounds)
        self._bitmaps = parity_bitmaps(self._words, self._bounds, _BITMAP_WIDTH)
        self._counters = count_sketches(self._words, self._bounds, _SKETCH_WIDTH)

    def _allowed_edits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            np.maximum(self._sizes[left], self._sizes[right])
            * self._edits
            // self._per_words
        )

    def are_possible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # A substitution changes the bag of words by two; an insertion or deletion changes it by one.
        max_distance = 2 * self._allowed_edits(left, right) - np.abs(
            self._sizes[left] - self._sizes[right]
        )
        is_possible = (
            hamming_distances(self._bitmaps[left], self._bitmaps[right]) <= max_distance
        )
        sketch_diffs = (
            self._counters[left[is_possible]] - self._counters[right[is_possible]]
        )
        is_possible[is_possible] = (
            np.abs(sketch_diffs).sum(axis=1) <= max_distance[is_possible]
        )
        return is_possible

    def match(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = np.zeros(len(left), bool)
        word_lists = (self._words, self._bounds)
        batch_bounds = run_bounds(np.cumsum(self._sizes[left]) // _MATCH_BATCH_WORDS)
        for start, end in pairwise(batch_bounds):
            pairs = left[start:end], right[start:end]
            is_match[start:end] = are_within_distance(
                self._allowed_edits(*pairs), *word_lists, *pairs
            )
        return is_match


@staged
def _group_similar_lines(
    members: DataFrame, variants: DataFrame, edits: Fraction, tile_bytes: int
) -> DataFrame:
    """Return (id, group_id) for candidates within ``edits`` edits per word of another candidate."""
    ids = members.select("id").hint("shuffle_hash")
    items = stage(variants.select("id", "words").join(ids, "id", "left_semi"))
    block_sizes = members.groupBy("block").count()
    oversized_blocks = stage(
        block_sizes.filter(col("count") > max_items_per_tile(tile_bytes))
    )
    if not oversized_blocks.isEmpty():
        skewed_members = SkewedRows(members, ["block"])
        split_members = split_by_rare_words(
            skewed_members.join(oversized_blocks, "left_semi"), items, edits
        )
        members = stage(
            split_members.union(skewed_members.join(oversized_blocks, "left_anti"))
        )
    weighted_members = members.select(
        "block", "id", (4 * col("n_words").cast("bigint")).alias("weight")
    )
    return SweptBlocks(
        weighted_members, items, partial(_EditDistanceMatcher, edits), tile_bytes
    ).groups()


@staged
def _find_duplicate_lines(
    texts: DataFrame, min_similarity: float, exact: bool, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    edits = 1 - Fraction(min_similarity).limit_denominator()
    lines = _stage_line_hashes(texts)
    variants = lines.filter("is_variant")
    groups = _group_similar_lines(
        stage(build_candidate_blocks(variants, edits, exact)),
        variants,
        edits,
        tile_bytes,
    )

    matched_variants = variants.join(groups.hint("shuffle_hash"), "id")
    # A group is keyed by its id, or by its digests if it holds only copies of a single variant.
    group_keys = ["group_id", "group_tag"]
    group_key_exprs = coalesce("group_id", "digest"), nvl2(
        "group_id", lit(0), "second_digest"
    )
    duplicate_digests = (
        stack([matched_variants, lines.filter("NOT is_variant")])
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.max("group_id").alias("group_id"))
        .select(*_DIGEST_COLUMNS, *group_key_exprs)
        .toDF(*_DIGEST_COLUMNS, *group_keys)
    )
    line_positions = lines.select("doc_id", "line_no", *_DIGEST_COLUMNS)
    grouped = stage(
        salted_join(line_positions, duplicate_digests, _DIGEST_COLUMNS).drop(
            *_DIGEST_COLUMNS
        )
    )
    position = struct("doc_id", "line_no")
    return (
        lookup_join(
            grouped,
            grouped.groupBy(group_keys).agg(F.min(position).alias("kept")),
            group_keys,
        )
        .filter(position != col("kept"))
        .select("doc_id", "line_no", "kept.doc_id", "kept.line_no")
        .toDF("doc_id", "line_no", "kept_doc_id", "kept_line_no")
    )


def repeated_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
    *,
    exact: bool = True,
) -> DataFrame:
    """Return doc_id, line_no, kept_doc_id and kept_line_no for every duplicate line to remove.

    Documents are first deduplicated with :func:`deduplicate_by_id`. Lines are split on line feeds
    and numbered from 0. Case, punctuation, whitespace and digit values are ignored, and a line
    with no letter or digit is always kept. Two lines match if 1 - (word-level edit distance / word
    count of the longer line) is at least ``min_similarity``. Each group keeps the line with the
    smallest (doc_id, line_no). If ``exact`` is false, candidates come from SimHash alone, so
    heavily edited duplicates are likely to be missed.
    """
    return _find_duplicate_lines(
        select_texts(deduplicate_by_id(docs)), min_similarity, exact, tile_bytes
    )


def remove_repeated_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, *, exact: bool = True
) -> DataFrame:
    """Deduplicate documents with :func:`deduplicate_by_id` and remove their :func:`repeated_lines`.

    All columns are preserved, and a text with no lines removed is unchanged, even if null.
    ``removed_lines`` lists the removed line numbers and overwrites any column of that name.
    """
    docs = deduplicate_by_id(docs)
    duplicates_by_doc = _find_duplicate_lines(
        select_texts(docs), min_similarity, exact
    ).groupBy("doc_id")
    removed = duplicates_by_doc.agg(
        sort_array(collect_list("line_no")).alias("removed")
    )
    is_changed = col("removed").isNotNull()
    rows = join_documents(docs, removed, "left").withColumn(
        "lines", when(is_changed, split("row.text", "\n"))
    )
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(kept_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    updated_row = (
        col("row")
        .withField(
            "text", when(is_changed, deduplicated_text).otherwise(col("row.text"))
        )
        .withField("removed_lines", coalesce("removed", array()))
    )
    return rows.select(updated_row.alias("row")).select("row.*")
