"""Equi-joins that handle key skew on the left side."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from wardlake.operators.skew import HotKeys, target_split_count, find_hot_keys
from wardlake.runtime.scratch import materialize
from wardlake.runtime.sizes import can_broadcast


class SkewedRows:
    """The left side of one or more joins, with hot keys detected lazily and cached.

    Unlike :func:`lookup_join`, this needs extra passes over the data. They pay off when the left
    side is a full feed that should not be shuffled for a small lookup, or is joined repeatedly.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._expects_large_lookups = False

    @cached_property
    def _hot_keys(self) -> HotKeys | None:
        return find_hot_keys(self._rows.select(self._keys))

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join a lookup table with few rows per key (inner, left, left_semi or left_anti).

        If both sides are estimated to be large, the lookup is materialized to get its actual size
        and broadcast if small enough. Otherwise a shuffle join is used, with the hot keys salted.
        After one large lookup, later ones are not materialized, so iterative joins stay lazy.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"cannot spread the hot keys of a {how} join")
        if not can_broadcast(lookup):
            if can_broadcast(self._rows):
                return self._rows.join(lookup, self._keys, how)
            if not self._expects_large_lookups:
                lookup = materialize(lookup)
            if not can_broadcast(lookup):
                self._expects_large_lookups = True
                return self._shuffled_join(lookup, how)
        return self._rows.join(broadcast(lookup), self._keys, how)

    def _shuffled_join(self, lookup: DataFrame, how: str) -> DataFrame:
        if not self._hot_keys:
            return self._rows.join(lookup, self._keys, how)
        num_salts = when(
            self._hot_keys.is_hot, target_split_count(lookup.sparkSession)
        ).otherwise(1)
        # Salt on the partition ID and numeric columns, not on randomness or row order, so task
        # retries are deterministic. The partition ID still spreads out exact duplicates.
        salt_cols = [
            name
            for name, dtype in self._rows.dtypes
            if dtype in ("bigint", "timestamp")
        ]
        salt = pmod(F.hash(spark_partition_id(), *salt_cols), num_salts)
        salted = self._rows.withColumn("_salt", salt)
        # Equal keys only hash to the same value if their data types match.
        key_casts = {
            key: col(key).cast(self._rows.schema[key].dataType) for key in self._keys
        }
        replicated_lookup = lookup.withColumns(key_casts).withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, [*self._keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a single :class:`SkewedRows` join. ``rows`` is sampled, so it should be cheap to scan."""
    return SkewedRows(rows, keys).join(lookup, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key, without a sampling pass.

    AQE splits skewed join partitions only if no adjacent operator, such as an aggregation on the
    same key, reuses the partitioning. An extra join key forces dedicated shuffles for the join.
    """
    key_hash = F.hash(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")
