"""Deduplication by key. Duplicates are always reduced map-side, before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby, takewhile
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    left,
    length,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from wardlake.runtime.scratch import materialize
from wardlake.runtime.sizes import estimate_size_bytes, can_broadcast

# Broadcasting the hashes of this many keys takes about 40 MB.
MAX_BROADCAST_KEYS = 1_000_000
_MAX_RANGES = 128
# Trailing characters ignored when grouping keys into ranges; the first width yields a single range.
_RANGE_WIDTHS = (1 << 30, 9, 7, 5, 3)
# Approximate cost of broadcasting one key, expressed in shuffled bytes of stored keys.
_BROADCAST_COST_BYTES = 50
# Likewise for assigning one key to its ranges. Batches under _SMALL_BATCH_BYTES skip the count.
_RANGE_COST_BYTES = 50
_SMALL_BATCH_BYTES = 1 << 18


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark plans this rank filter as a window group limit that also runs before the shuffle, so each
    task emits one row per key. Unlike ``min_by`` on a struct, it allows column pruning.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def most_frequent(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each key's most frequent non-null value as ``output_col``; ties go to the smallest.

    If ``weight`` is given, each row is weighted by that column.
    """
    grouped = df.dropna(subset=[value_col]).groupBy(*keys, value_col)
    counts = grouped.agg(F.sum(weight or lit(1)).alias("_count"))
    sort_key = struct(-col("_count"), value_col)
    return counts.groupBy(*keys).agg(min_by(value_col, sort_key).alias(output_col))


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_key_range_filter(batch: DataFrame, key: str) -> tuple[Column, int]:
    """Return a predicate of a few tight ranges covering the batch's keys, and its row count."""
    key_str = col(key).cast("string")
    width = col("width")
    limit = _MAX_RANGES * len(_RANGE_WIDTHS) + 1
    range_stats = (
        batch.withColumn("width", explode(lit(list(_RANGE_WIDTHS))))
        .groupBy(width, left(key_str, length(key_str) - width))
        .agg(
            F.min(key).alias("least"),
            F.max(key).alias("greatest"),
            count("*").alias("rows"),
        )
        .orderBy(desc(width))
        .take(limit)
    )
    coarse_to_fine = (
        list(ranges) for _, ranges in groupby(range_stats, lambda row: row.width)
    )
    *_, finest_ranges = [], *takewhile(
        lambda ranges: len(ranges) <= _MAX_RANGES, coarse_to_fine
    )
    predicates = (col(key).between(row.least, row.greatest) for row in finest_ranges)
    return reduce(or_, predicates, lit(False)), sum(row.rows for row in finest_ranges)


def _pruning_exceeds_shuffle_cost(batch_keys: DataFrame, stored: DataFrame) -> bool:
    """Return whether computing the key ranges costs more than shuffling all of ``stored``."""
    if estimate_size_bytes(batch_keys) < _SMALL_BATCH_BYTES:
        return False
    return batch_keys.count() * _RANGE_COST_BYTES > estimate_size_bytes(stored)


def prune_by_key_ranges(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table at scan time to the rows whose key may occur in ``batch``.

    This avoids shuffling the whole table to join it with a small batch. Key range predicates enable
    data skipping on a sorted table, and the key hashes are broadcast if there are few enough.
    The table is returned unfiltered unless the batch is much smaller than it.
    """
    if can_broadcast(stored) or _pruning_exceeds_shuffle_cost(
        batch.select(*keys), stored
    ):
        return stored
    range_filter, batch_count = _build_key_range_filter(batch, keys[0])
    pruned = stored.filter(range_filter)
    if batch_count > min(
        MAX_BROADCAST_KEYS, estimate_size_bytes(stored) // _BROADCAST_COST_BYTES
    ):
        return pruned
    key_hashes = broadcast(batch.select(xxhash64(*keys).alias("_hash")))
    return pruned.join(key_hashes, xxhash64(*keys) == col("_hash"), "left_semi")


def unseen(
    df: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    batch: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``stored``. ``df`` must be unique by key.

    ``batch`` is a table that is cheap to scan and contains every key in ``df``, such as the source
    records it was derived from. If omitted, ``df`` is materialized and used instead.
    """
    existing_keys = stored.select(*keys)
    if not can_broadcast(existing_keys):
        if batch is None:
            df = batch = materialize(df)
        existing_keys = prune_by_key_ranges(existing_keys, batch, keys)
    return df.join(existing_keys, list(keys), "left_anti")
