"""Exact Jaccard similarity self-join that avoids all-pairs comparison and collecting whole sets.

Identical sets are deduplicated first. Items are ordered by ascending frequency, so two similar
sets must share items in their prefixes (prefix filtering: Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008). Items are also hashed into classes: among any
``classes + 1`` shared items, two fall in the same class. Sets therefore become candidates only if
they share two rare items of one class, and a very common item generates no candidates on its own.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardlake.operators.joins import lookup_join
from wardlake.operators.ordering import add_row_number
from wardlake.runtime.scratch import materialize

# The class count doubles as a set's required overlap doubles, keeping only a few items per class.
_OVERLAP_PER_CLASS = 6


def _meets_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check, using integer arithmetic, whether the overlap meets the Jaccard threshold."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _deduplicate_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return (owner, size, set_id). Identical sets share a 128-bit fingerprint and a set ID."""
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "item")) for seed in (0, 1)))
    sets = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), fingerprint.alias("fingerprint"))
        .filter(col("size") >= min_size)
    )
    set_ids = sets.groupBy("fingerprint").agg(F.min("owner").alias("set_id"))
    return lookup_join(sets, set_ids, ["fingerprint"]).select("owner", "size", "set_id")


def _rank_items_by_frequency(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return items found in multiple sets; ``remaining`` ranks a set's items, most frequent first."""
    items = lookup_join(members.withColumnRenamed("owner", "set_id"), sets, ["set_id"])
    item_counts = items.groupBy("item").count().filter(col("count") > 1)
    sort_cols = {"rarity": -col("count"), "code": xxhash64("item")}
    shared_items = (
        lookup_join(items, item_counts, ["item"]).withColumns(sort_cols).drop("count")
    )
    return add_row_number(
        materialize(shared_items), ["set_id"], list(sort_cols), "remaining"
    )


def _build_signatures(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a signature for each pair of a set's prefix items that fall in the same class.

    Two sets are compared using the smaller one's class count, so a set emits signatures for every
    class count a smaller match could have. ``reach`` is the item pair's upper bound on the overlap.
    """
    min_jaccard = float(threshold)
    size = col("size")

    def level_for_size(smaller_size: Column) -> Column:
        min_overlap = smaller_size * (2 * min_jaccard / (1 + min_jaccard))
        return floor(log2(greatest(min_overlap / _OVERLAP_PER_CLASS, lit(1.0))))

    levels = sequence(level_for_size(size * min_jaccard - 1), level_for_size(size))
    prefixes_by_class = (
        items.withColumn("level", explode(levels))
        .withColumn("classes", F.pow(lit(2), "level").cast("bigint"))
        .withColumn("reach", col("remaining") + col("classes"))
        .filter(col("reach") * threshold.denominator >= size * threshold.numerator)
        .groupBy("set_id", "size", "level", pmod("code", "classes"))
        .agg(collect_list(struct("reach", "code")).alias("leading"))
    )
    return (
        prefixes_by_class.withColumn("rarer", explode("leading"))
        .withColumn("commoner", explode("leading"))
        .filter(col("rarer.reach") > col("commoner.reach"))
        .select(
            xxhash64("level", "rarer.code", "commoner.code").alias("signature"),
            "set_id",
            "size",
            "commoner.reach",
            (col("level") == level_for_size(size)).alias("is_own_level"),
        )
    )


def _generate_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs (a, size_a, b, size_b), where ``a`` is the smaller set."""
    size = col("size")
    size_a = col("size_a")
    size_b = col("size_b")
    smaller_side_filter = col("is_own_level") & _meets_threshold(
        col("reach"), size, size, threshold
    )
    columns = ["signature", "set_id", "size", "reach"]
    a = (
        signatures.filter(smaller_side_filter)
        .select(columns)
        .toDF("signature", "a", "size_a", "reach_a")
    )
    b = signatures.select(columns).toDF("signature", "b", "size_b", "reach_b")
    return (
        lookup_join(b, a, ["signature"])
        .filter((size_a < size_b) | ((size_a == size_b) & (col("a") < col("b"))))
        .filter(
            _meets_threshold(
                least("reach_a", "reach_b", "size_a"), size_a, size_b, threshold
            )
        )
        .select("a", "size_a", "b", "size_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter candidates by exact overlap, looking up the smaller set's items in the larger set."""
    set_items = items.select("set_id", "item")
    return (
        lookup_join(set_items.toDF("a", "item"), candidates, ["a"])
        .join(set_items.toDF("b", "item"), ["b", "item"], "left_semi")
        .groupBy("a", "size_a", "b", "size_b")
        .agg(count("*").alias("shared"))
        .filter(
            _meets_threshold(col("shared"), col("size_a"), col("size_b"), threshold)
        )
    )


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 2
) -> DataFrame:
    """Find pairs of owners with similar item sets, given (owner, item) rows.

    Returns owner_a < owner_b, ``shared`` and ``jaccard`` for every pair of sets that have at least
    ``min_size`` items each, share two or more items and meet the Jaccard threshold.
    """
    if not 0 < threshold <= 1 or min_size < 2:
        raise ValueError(
            "the threshold must lie in (0, 1] and the least size be 2 or more"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    members = materialize(members.select("owner", "item").dropna().distinct())
    owners = materialize(_deduplicate_sets(members, min_size))
    distinct_sets = owners.filter(col("owner") == col("set_id")).drop("owner")
    items = materialize(_rank_items_by_frequency(members, distinct_sets))

    verified = _verify_candidate_pairs(
        _generate_candidate_pairs(_build_signatures(items, ratio), ratio), items, ratio
    )
    pairs = verified.union(
        distinct_sets.select("set_id", "size", "set_id", "size", "size")
    )
    for side in ("a", "b"):
        side_owners = owners.select(
            col("set_id").alias(side), col("owner").alias(f"owner_{side}")
        )
        pairs = lookup_join(side_owners, pairs, [side])
    overlap = col("shared")
    return pairs.filter(
        (col("a") != col("b")) | (col("owner_a") < col("owner_b"))
    ).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        overlap,
        (overlap / (col("size_a") + col("size_b") - overlap)).alias("jaccard"),
    )
