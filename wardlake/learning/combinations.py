"""Find high-gain feature combinations shared by sources, without shuffling the combinations.

A combination has at most one feature (``trait``) of each kind, and its first feature is its
*anchor*. Each source emits one row per anchor, listing its features of later kinds. Partitioning by
anchor co-locates all sources that could share a combination, which is then extended one kind at a
time for as long as at least two sources share it.

For a scanner, the total size of these lists would be its paths times its targets. Such wide sources
are first reduced to their intersection with each other source, which preserves every shared
combination.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import stack
from wardlake.runtime.scratch import materialize
from wardlake.runtime.session import get_shuffle_partitions

# Sorting this many feature pairs takes about 150 MB of memory per task.
_PAIRS_PER_TASK = 1_000_000
_ANCHOR_COLUMNS = ("src_ip", "kinds", "anchor", "sum")


def filter_shared_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep rows whose key is shared by multiple sources, and add the minimum src_ip as ``hub``."""
    window = Window.partitionBy(*key_columns)
    bounds = {
        "hub": F.min("src_ip").over(window),
        "_last": F.max("src_ip").over(window),
    }
    return df.withColumns(bounds).filter(col("hub") != col("_last")).drop("_last")


def _collect_features_by_kind(kinds: Sequence[str]) -> list[Column]:
    feature = struct("kind", "trait", "gain")
    return [
        collect_set(when(col("kind") == kind, feature)).alias(kind) for kind in kinds
    ]


def _can_reach_threshold(threshold: float, remaining_kinds: Sequence[str]) -> Column:
    """Check whether adding the best feature of each remaining kind would reach the threshold."""
    max_gains = (
        coalesce(array_max(f"{kind}.gain"), lit(0.0)) for kind in remaining_kinds
    )
    return reduce(operator.add, max_gains, col("sum")) >= threshold


def _estimate_join_costs(features: DataFrame) -> DataFrame:
    """Count each source's feature ``pairs`` and its matches with other sources (``meetings``)."""
    feature_count = col("own")
    by_kind = features.groupBy("src_ip", "kind").agg(
        count("*").alias("own"), F.sum("others").alias("others")
    )
    pair_count = (
        F.sum(feature_count) * F.sum(feature_count)
        - F.sum(feature_count * feature_count)
    ) / 2
    return by_kind.groupBy("src_ip").agg(
        pair_count.alias("pairs"), F.sum("others").alias("meetings")
    )


def _build_feature_profiles(
    features: DataFrame, wide_sources: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Collect each source's features by kind; for wide sources, those shared with each partner."""
    partners = features.select("trait", col("src_ip").alias("partner"))
    wide_matches = lookup_join(
        partners,
        lookup_join(features, wide_sources, ["src_ip"], "left_semi"),
        ["trait"],
    )
    narrow_features = lookup_join(features, wide_sources, ["src_ip"], "left_anti")
    kind_count = sum((size(kind) > 0).cast("int") for kind in kinds)
    return (
        stack([narrow_features, wide_matches.filter(col("partner") != col("src_ip"))])
        .repartition("src_ip", "partner")
        .groupBy("src_ip", "partner")
        .agg(*_collect_features_by_kind(kinds))
        .filter(kind_count > 1)
        .drop("partner")
    )


def _select_anchor_features(
    profiles: DataFrame, threshold: float, kind: str, *remaining_kinds: str
) -> DataFrame:
    """Return the anchors of a kind that can reach the threshold, with their ``later`` features."""
    anchors = profiles.select(
        "src_ip", inline(kind).alias(*_ANCHOR_COLUMNS[1:]), *remaining_kinds
    )
    candidates = anchors.filter(_can_reach_threshold(threshold, remaining_kinds))
    return candidates.select(*_ANCHOR_COLUMNS, concat(*remaining_kinds).alias("later"))


def _extend_combinations(
    combinations: DataFrame, threshold: float, kind: str, *remaining_kinds: str
) -> DataFrame:
    """Extend each combination with zero or one feature of the given kind, then prune."""
    exploded = combinations.withColumn("added", explode(concat(kind, array(lit(None)))))
    extended = exploded.withColumns(
        {
            "key": xxhash64("key", "added.trait"),
            "kinds": concat_ws(",", "kinds", "added.kind"),
            "sum": col("sum") + coalesce("added.gain", lit(0.0)),
        }
    )
    candidates = extended.drop(kind, "added").filter(
        _can_reach_threshold(threshold, remaining_kinds)
    )
    return filter_shared_keys(candidates, "anchor", "key")


def find_shared_combinations(
    features: DataFrame, kinds: Sequence[str], threshold: float
) -> DataFrame:
    """Return src_ip, ``kinds`` and ``hub`` for each combination that qualifies for multiple sources.

    ``features`` has the columns src_ip, kind, trait, gain (positive) and ``others``, the number of
    other sources with that feature. A combination qualifies if it has two or more features whose
    gains sum to at least ``threshold``.
    """
    features = materialize(features)
    costs = materialize(_estimate_join_costs(features))
    wide_sources = materialize(
        costs.filter(col("pairs") > col("meetings")).select("src_ip")
    )
    profiles = materialize(_build_feature_profiles(features, wide_sources, kinds))
    total_cost = costs.agg(F.sum(least("pairs", "meetings"))).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(features.sparkSession),
        math.ceil(total_cost / _PAIRS_PER_TASK),
    )

    anchors = stack(
        _select_anchor_features(profiles, threshold, *kinds[i:])
        for i in range(len(kinds) - 1)
    )
    pairs = anchors.repartition(num_partitions, "anchor").select(
        *_ANCHOR_COLUMNS, inline("later")
    )
    combinations = (
        filter_shared_keys(pairs, "anchor", "trait")
        .groupBy(*_ANCHOR_COLUMNS)
        .agg(*_collect_features_by_kind(kinds[1:]))
    )
    combinations = combinations.withColumn("key", col("anchor"))
    for i in range(1, len(kinds)):
        combinations = _extend_combinations(combinations, threshold, *kinds[i:])
    return combinations.filter(col("kinds").contains(",")).select(
        "src_ip", "kinds", "hub"
    )
