"""Substring deduplication: remove long passages found in earlier documents, using seed-and-extend.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
window of words: its *anchor*. Identical windows select the same anchor, so joining documents on
anchors has no false negatives. A *seed* is an occurrence of an anchor in a document, and its
*context* is the words of all windows that selected it. Seeds are extended in both directions within
their contexts, and the matches of consecutive seeds are merged into maximal repeats.

Identical contexts match in full without a word-by-word comparison, so a passage takes linear time
however often it is duplicated. An anchor that occurs in very many distinct contexts is not selective
enough to be a useful seed, so the whole windows around it are matched instead.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlake.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_text_chunks,
    align_batches_to_groups,
)
from wardlake.llm.corpus import (
    deduplicate_by_id,
    join_texts,
    stage,
    staged,
    select_texts,
)
from wardlake.llm.hashing import RollingHasher
from wardlake.llm.ragged import (
    counts_to_bounds,
    from_lists,
    parent_indices,
    concat_ranges,
    run_bounds,
    to_lists,
)
from wardlake.llm.words import Words, split_words
from wardlake.operators.joins import salted_join
from wardlake.operators.ordering import merge_overlapping_spans
from wardlake.operators.skew import target_split_count

MIN_WORDS = 50
MAX_CONTEXTS = 32

_MATCH_SCHEMA = "doc_id BIGINT, start INT, end INT"
_CONTEXT_COLUMNS = ("anchor", "context")
_POSITION_MASK = 0xFFFFFFFF


def _anchor_length(window: int) -> int:
    """Return the anchor length in words. Longer anchors match by chance less, but more are needed."""
    return (window + 2) // 3


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _winnow(window: int, chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    anchor_length = _anchor_length(window)
    hasher = RollingHasher(words.hashes())
    positions = np.arange(words.bounds[-1] - anchor_length + 1)
    anchors = hasher.between(positions, positions + anchor_length)
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.bounds[:-1], window_counts)
    # Pack the position into the low bits so the minimum also gives its index; ties go to the leftmost.
    min_hashes = _sliding_minimum(
        anchors & ~_POSITION_MASK | positions, window - anchor_length + 1
    )
    min_positions = min_hashes[window_starts] & _POSITION_MASK

    seed_bounds = run_bounds(min_positions)
    anchor_pos = min_positions[seed_bounds[:-1]]
    start = window_starts[seed_bounds[:-1]]
    end = window_starts[seed_bounds[1:] - 1] + window
    doc_indices = parent_indices(window_counts)[seed_bounds[:-1]]
    return {
        "anchor": anchors[anchor_pos],
        "context": hasher.between(start, end),
        "doc_id": chunk["doc_id"].to_numpy()[doc_indices],
        "at": anchor_pos - words.bounds[doc_indices],
        "start": start - words.bounds[doc_indices],
        "end": end - words.bounds[doc_indices],
    }


def _filter_shared_anchors(seeds_df: DataFrame) -> DataFrame:
    """Keep seeds whose anchor occurs in multiple documents, and add the anchor's ``n_seeds``."""
    anchor_stats_df = seeds_df.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        F.count("*").alias("n_seeds"),
    )
    return salted_join(
        seeds_df,
        stage(anchor_stats_df.filter("is_shared").drop("is_shared")),
        ["anchor"],
    )


def _mark_duplicate_seeds(seeds_df: DataFrame) -> DataFrame:
    """Add ``is_copy``: whether a document with a smaller id has a seed with the same context."""
    first_docs_df = seeds_df.groupBy(*_CONTEXT_COLUMNS).agg(
        F.min("doc_id").alias("first")
    )
    is_copy = col("doc_id") > col("first")
    return (
        salted_join(seeds_df, first_docs_df, _CONTEXT_COLUMNS)
        .withColumn("is_copy", is_copy)
        .drop("first")
    )


def _hash_context_words(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    seed_structs = chunk["seeds"].flatten()
    seeds = {
        field.name: seed_structs.field(field.name).to_numpy()
        for field in seed_structs.type
    }
    starts = (
        np.repeat(words.bounds[:-1], chunk["seeds"].value_lengths()) + seeds["start"]
    )
    lengths = seeds["end"] - seeds["start"]
    return seeds | {
        "words": to_lists(
            words.hashes()[concat_ranges(starts, lengths)], counts_to_bounds(lengths)
        )
    }


def _with_context_words(seeds_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``words`` column with the word hashes of each seed's context."""
    seed_struct = struct("anchor", "n_seeds", "at", "doc_id", "start", "end")
    doc_seeds_df = join_texts(
        texts, seeds_df.groupBy("doc_id").agg(collect_list(seed_struct).alias("seeds"))
    )
    schema = (
        f"anchor BIGINT, n_seeds BIGINT, at INT, {_MATCH_SCHEMA}, words ARRAY<BIGINT>"
    )
    return map_text_chunks(doc_seeds_df, _hash_context_words, schema)


def _extend_seeds(window: int, batches: Batches) -> Iterator[Columns]:
    """Extend each seed in both directions against same-anchor seeds in earlier documents."""
    # Align contexts at their anchors, padding each row with a value that matches no other row.
    margin = window - _anchor_length(window) + 1
    for seeds in align_batches_to_groups(batches, ["anchor"]):
        anchors, doc_ids, anchor_pos, start = (
            seeds[c].to_numpy() for c in ("anchor", "doc_id", "at", "start")
        )
        words, bounds = from_lists(seeds["words"])
        aligned = np.repeat(np.arange(len(seeds))[:, None], margin + window + 1, axis=1)
        aligned[
            parent_indices(np.diff(bounds)),
            concat_ranges(margin - (anchor_pos - start), np.diff(bounds)),
        ] = words
        for lag in count(1):
            is_same_anchor = anchors[lag:] == anchors[:-lag]
            if not is_same_anchor.any():
                break
            later_rows = (
                np.flatnonzero(is_same_anchor & (doc_ids[lag:] > doc_ids[:-lag])) + lag
            )
            is_mismatch = aligned[later_rows] != aligned[later_rows - lag]
            left, right = is_mismatch[:, margin - 1 :: -1].argmax(1), is_mismatch[
                :, margin:
            ].argmax(1)
            matches = {
                "doc_id": doc_ids[later_rows],
                "start": anchor_pos[later_rows] - left,
                "end": anchor_pos[later_rows] + right,
            }
            yield {
                name: values[left + right >= window] for name, values in matches.items()
            }


def _has_earlier_duplicate(group_col: str) -> Column:
    """Return whether a document with a smaller id has the same context and ``group_col`` value."""
    return col("doc_id") > F.min("doc_id").over(
        Window.partitionBy(*_CONTEXT_COLUMNS, group_col)
    )


def _match_whole_windows(seeds_df: DataFrame, window: int) -> DataFrame:
    window_offset = explode(sequence(lit(0), size("words") - window))
    start = col("start") + col("skipped")
    windows_df = seeds_df.withColumn("skipped", window_offset).select(
        "anchor",
        xxhash64(F.slice("words", col("skipped") + 1, window)).alias("context"),
        "doc_id",
        start.alias("start"),
    )
    # Salt identical windows to avoid skew, then compare only each salt's first document globally.
    salt = pmod(xxhash64("doc_id"), lit(target_split_count(seeds_df.sparkSession)))
    salted_df = windows_df.withColumn("piece", salt).withColumn(
        "is_copy", _has_earlier_duplicate("piece")
    )
    regrouped_df = salted_df.withColumn("meeting", when(col("is_copy"), col("piece")))
    flagged_df = regrouped_df.withColumn(
        "is_copy", col("is_copy") | _has_earlier_duplicate("meeting")
    )
    return flagged_df.filter("is_copy").select(
        "doc_id", "start", (col("start") + window).alias("end")
    )


@staged
def _find_maximal_repeats(
    texts: DataFrame, window: int, max_contexts: int
) -> DataFrame:
    schema = f"anchor BIGINT, context BIGINT, at INT, {_MATCH_SCHEMA}"
    seeds_df = _filter_shared_anchors(
        stage(map_text_chunks(texts, partial(_winnow, window), schema))
    )
    seeds_df = stage(_mark_duplicate_seeds(stage(seeds_df.drop("n_seeds"))))
    context_matches_df = seeds_df.filter("is_copy").select("doc_id", "start", "end")

    unique_seeds_df = stage(
        _with_context_words(
            _filter_shared_anchors(seeds_df.filter(~col("is_copy"))), texts
        )
    )
    is_hot_anchor = col("n_seeds") > max_contexts
    partitioned_df = unique_seeds_df.filter(~is_hot_anchor).repartition("anchor")
    sorted_df = partitioned_df.sortWithinPartitions("anchor", "doc_id")
    extended_matches_df = map_batches(
        sorted_df, partial(_extend_seeds, window), _MATCH_SCHEMA
    )
    window_matches_df = _match_whole_windows(
        unique_seeds_df.filter(is_hot_anchor), window
    )
    return merge_overlapping_spans(
        context_matches_df.union(extended_matches_df).union(window_matches_df),
        ["doc_id"],
        "start",
        "end",
    )


def _remove_repeats(
    text: bytes, words: Words, doc_index: int, repeats: list[dict]
) -> bytes:
    """Remove each repeated span and its trailing whitespace from one text."""
    starts = words.starts[words.bounds[doc_index] : words.bounds[doc_index + 1]]
    indent = len(text) - len(text.lstrip())
    byte_offsets = np.append(starts - starts[0] + indent, len(text))
    cut_points = [
        0,
        *(byte_offsets[repeat[key]] for repeat in repeats for key in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(cut_points[::2], cut_points[1::2])
    )


def _cut(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    repeats = [spans or [] for spans in chunk["repeats"].to_pylist()]
    return {
        "doc_id": chunk["doc_id"],
        "text": [
            (
                _remove_repeats(texts[doc_index], words, doc_index, spans)
                if spans
                else texts[doc_index]
            )
            for doc_index, spans in enumerate(repeats)
        ],
        "n_words": words.counts,
        "n_removed": [
            sum(span["end"] - span["start"] for span in spans) for spans in repeats
        ],
        "repeats": repeats,
    }


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Return doc_id, text, n_words, n_removed and repeats per document after :func:`deduplicate_by_id`.

    Words are split on ASCII whitespace and compared as 64-bit hashes, without normalization. A word
    is removed if it is part of ``min_words`` consecutive words that also occur in the original text
    of a document with a smaller id; repeats within a single document are kept. ``text`` is the
    remaining text with its whitespace preserved, or empty if the input is null. ``repeats`` lists
    the removed spans as zero-based word indices, with start inclusive and end exclusive.

    ``max_contexts`` limits how many seeds per anchor are extended pairwise. It does not affect the
    result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = select_texts(deduplicate_by_id(docs))
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("repeats")
    repeats_df = (
        _find_maximal_repeats(texts, min_words, max_contexts)
        .groupBy("doc_id")
        .agg(sorted_spans)
    )
    schema = (
        "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,"
        " repeats ARRAY<STRUCT<start INT, end INT>>"
    )
    return map_text_chunks(join_texts(texts, repeats_df, "left"), _cut, schema)
