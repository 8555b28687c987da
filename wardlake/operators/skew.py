"""Detection of hot keys: keys with more rows than a single task should process.

Hot keys only affect how work is distributed, never the query result, so sampling is sufficient.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, struct, xxhash64

from wardlake.runtime.session import get_shuffle_partitions
from wardlake.runtime.sizes import estimate_size_bytes

SAMPLE_SEED = 11

_SPLITS_PER_TASK = 4
_MAX_SPLITS = 4096
_SAMPLE_BYTES = 1 << 19
_MIN_SAMPLE_FRACTION = 0.01


class HotKeys(NamedTuple):
    """A predicate matching a table's hot keys, and the estimated number of matching rows."""

    is_hot: Column
    rows: float


def target_split_count(spark: SparkSession) -> int:
    """Return the number of equal-sized splits needed to balance work across shuffle partitions."""
    return min(_SPLITS_PER_TASK * get_shuffle_partitions(spark), _MAX_SPLITS)


def find_hot_keys(keys_df: DataFrame) -> HotKeys | None:
    """Find the keys with more rows than fit in one split (see :func:`target_split_count`)."""
    num_splits = target_split_count(keys_df.sparkSession)
    key_hash = xxhash64(struct(*keys_df.columns))
    fraction = max(
        _SAMPLE_BYTES / max(estimate_size_bytes(keys_df), _SAMPLE_BYTES),
        _MIN_SAMPLE_FRACTION,
    )
    sample = keys_df.sample(fraction, SAMPLE_SEED).select(key_hash.alias("key_hash"))
    top_keys = sample.rollup("key_hash").count().orderBy(desc("count"), "key_hash")
    counts = dict(top_keys.take(num_splits + 1))
    total = counts.pop(None, 0)
    hot_counts = {
        hash_value: count
        for hash_value, count in counts.items()
        if count * num_splits > total
    }
    return (
        HotKeys(key_hash.isin(list(hot_counts)), sum(hot_counts.values()) / fraction)
        if hot_counts
        else None
    )
