"""Prefix filtering that groups sets into small neighbourhoods, so any two similar sets share one.

With all elements in a global order, rarest first, two sets of similarity t have their first common
element before the last fraction t of either set. A set therefore only needs to be compared with the
sets that contain one of its prefix elements, and a set with enough unique elements has no
candidates. The sets containing an element are grouped by their *leader*, the one with the smallest
id, so near-duplicates are compared in a few neighbourhoods rather than once per element.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wardlake.llm.batches import (
    Batches,
    Columns,
    group_bounds,
    map_batches,
    map_text_chunks,
    align_batches_to_groups,
)
from wardlake.llm.hashing import mix64
from wardlake.llm.ragged import run_bounds, to_lists
from wardlake.operators.skew import SAMPLE_SEED, target_split_count

# Returns the 64-bit hashes of each text and their bounds. Duplicate hashes are counted separately.
SetExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_ELEMENTS_PER_BUCKET = 1 << 18
_PACKED_TEXT_BYTES = 1 << 21
_SAMPLE_ONE_IN = 100
_HOT_BUCKET_FRACTION = 0.1
_MAX_HOT_ELEMENTS = 1 << 20


def _build_postings(sets_of: SetExtractor, chunk: pa.RecordBatch) -> Columns:
    elements, bounds = sets_of(chunk["text"])
    return {
        "element": elements,
        "id": np.repeat(chunk["doc_id"].to_numpy(), np.diff(bounds)),
    }


def find_hot_elements(
    sets: DataFrame,
    extract_postings: Callable[[DataFrame], DataFrame],
    bucket_size: float,
) -> pd.DataFrame:
    """Estimate the frequency (``holders``) and pick a ``leader`` for elements that skew a bucket.

    ``extract_postings`` converts sets to (element, id) rows. The matches do not depend on the
    element order or the choice of leaders, so sampling only affects how the work is distributed.
    """
    hot = (
        extract_postings(sets.sample(1 / _SAMPLE_ONE_IN, SAMPLE_SEED))
        .groupBy("element")
        .agg(
            (count("*") * _SAMPLE_ONE_IN).alias("holders"), F.min("id").alias("leader")
        )
        .where(col("holders") > max(_HOT_BUCKET_FRACTION * bucket_size, _SAMPLE_ONE_IN))
        .orderBy(desc("holders"), "element")
        .limit(_MAX_HOT_ELEMENTS)
    )
    return hot.toArrow().to_pandas().set_index("element")


def _pack_postings(postings: Columns, hot: pd.DataFrame, num_buckets: int) -> Columns:
    """Pack a chunk's postings into one row per bucket.

    Within a bucket, an element is identified by a 31-bit code; a collision only overestimates its
    frequency. Hot elements do not need counting, so they are salted across buckets and encoded as
    the bitwise complement of their row index in ``hot``.
    """
    elements = postings["element"]
    ids = postings["id"]
    hot_row = hot.index.get_indexer(elements)
    is_hot = hot_row >= 0
    codes = np.where(is_hot, ~hot_row, elements & 0x7FFFFFFF).astype(np.int32)
    elements[is_hot] = mix64(elements[is_hot] + ids[is_hot])
    keys = np.sort((elements >> 31) % num_buckets << 32 | np.arange(len(elements)))
    order = keys & 0xFFFFFFFF
    bounds = run_bounds(keys >> 32)
    return {
        "bucket": keys[bounds[:-1]] >> 32,
        "codes": to_lists(codes[order], bounds),
        "ids": to_lists(ids[order], bounds),
    }


def _find_shared_postings(bucket: pa.RecordBatch, hot: pd.DataFrame) -> Columns:
    """Return the set id, log2 frequency and leader of each posting whose element is not unique."""
    ids = bucket["ids"].flatten().to_numpy()
    code_indices, codes = pd.factorize(bucket["codes"].flatten().to_numpy())
    frequencies = np.bincount(code_indices)
    leaders = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(leaders, code_indices, ids)
    is_hot = codes < 0
    frequencies[is_hot] = hot["holders"].to_numpy()[~codes[is_hot]]
    leaders[is_hot] = hot["leader"].to_numpy()[~codes[is_hot]]
    is_shared = frequencies[code_indices] > 1
    return {
        "id": ids[is_shared],
        "frequency": np.log2(frequencies[code_indices[is_shared]]).astype(np.int8),
        "leader": leaders[code_indices[is_shared]],
    }


def build_neighbourhoods(
    texts: DataFrame,
    sets_of: SetExtractor,
    sizes: DataFrame,
    total: int,
    threshold: Fraction,
) -> DataFrame:
    """Return (leader, id, size) for the sets in ``sizes`` (id, size) that pass the prefix filter.

    Ids refer to rows of ``texts``, and ``total`` is the number of elements across all their sets.
    """

    def extract_postings(sample: DataFrame) -> DataFrame:
        return map_text_chunks(
            sample, partial(_build_postings, sets_of), "element BIGINT, id BIGINT"
        )

    spark = texts.sparkSession
    num_buckets = max(
        math.ceil(total / _ELEMENTS_PER_BUCKET), target_split_count(spark)
    )
    hot = spark.sparkContext.broadcast(
        find_hot_elements(texts, extract_postings, total / num_buckets)
    )
    packed_postings = map_text_chunks(
        texts,
        lambda chunk: _pack_postings(
            _build_postings(sets_of, chunk), hot.value, num_buckets
        ),
        "bucket INT, codes ARRAY<INT>, ids ARRAY<BIGINT>",
        _PACKED_TEXT_BYTES,
    )

    def find_shared_in_partition(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, ["bucket"]):
            for start, end in pairwise(group_bounds(batch, ["bucket"])):
                yield _find_shared_postings(batch[start:end], hot.value)

    by_bucket = packed_postings.repartition("bucket").sortWithinPartitions("bucket")
    shared_postings = map_batches(
        by_bucket,
        find_shared_in_partition,
        "id BIGINT, frequency TINYINT, leader BIGINT",
    )
    suffix_window = Window.partitionBy("id").orderBy(desc("frequency"), "leader")
    return (
        shared_postings.groupBy("id", "frequency", "leader")
        .count()
        .join(sizes, "id")
        .withColumn("remaining", F.sum("count").over(suffix_window))
        .where(
            threshold.denominator * col("remaining")
            >= threshold.numerator * col("size")
        )
        .select("leader", "id", "size")
        .distinct()
    )
