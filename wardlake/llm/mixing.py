"""Source mixing to target weights by entropy balancing (Hainmueller, 2012).

The mix should stay close to the original corpus, which uses each document once. Among all sampling
rates r with 0 <= r <= max_copies that meet each source's target word count, it selects those that
minimise the relative entropy, the sum of r ln r - r. They have the form
r = min(exp(tilt * size), max_copies), where the tilts minimise a convex dual whose gradient is each
source's word count minus its target. Each document belongs to one source, so the dual's Hessian is
diagonal and a single aggregation performs a Newton step for all sources. Only built-in SQL
functions are used, and not even the list of sources is collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asinh,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardlake.llm.corpus import (
    WORD_PATTERN,
    join_documents,
    deduplicate_by_id,
    stage,
    staged,
    select_texts,
)
from wardlake.operators.joins import lookup_join, salted_join
from wardlake.operators.ordering import with_cumulative_offsets

MAX_COPIES = 3

_MAX_ITERATIONS = 100
# The rounding step corrects any residual error in the rates.
_TOLERANCE = 1e-4
_PRIORITY_STEPS = 1 << 12


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct("source").alias("origin")


def assign_cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1 to ``period`` round-robin to the sources, in code point order, null last."""
    sources = docs.select("source", isnull("source").alias("is_null")).distinct()
    ranked = with_cumulative_offsets(
        stage(sources), ["is_null", "source"], lit(1), "rank"
    )
    return ranked.select("source", (col("rank") % period + 1).alias("weight"))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight, redistributing capped excess by water-filling."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(level * weight, cap)).drop(
                "weight"
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    tilted_rate = least(exp(col("tilt") * col("feature")), lit(max_copies))
    return (
        when(col("target") == 0, 0.0).when(col("size") == 0, 1.0).otherwise(tilted_rate)
    )


def _newton_step(state: DataFrame, histogram: DataFrame, max_copies: int) -> DataFrame:
    """Move each source's tilt towards the root of the dual's gradient, bracketed by (low, high).

    The step is taken on the log word count, which is nearly linear in the tilt. If the cap pushes
    the step outside the bracket, it falls back to bisection.
    """
    tilt = col("tilt")
    rate = _sampling_rate(max_copies)
    words = col("count") * col("size") * rate
    curvature = when(rate < max_copies, words * col("feature"))
    source_totals = (
        histogram.join(state, "origin")
        .groupBy(*state.columns)
        .agg(F.sum(words).alias("words"), F.sum(curvature).alias("curvature"))
    )
    gradient = col("words") - col("target")
    is_solved = F.abs(gradient) <= _TOLERANCE * col("target")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - log(try_divide("words", "target")) * try_divide(
        "words", "curvature"
    )
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(is_solved, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }
    return source_totals.withColumns(updates | {"is_solved": is_solved}).drop(
        "words", "curvature"
    )


def _with_tilts(sources: DataFrame, histogram: DataFrame, max_copies: int) -> DataFrame:
    # Features are at least 1, so the root is bracketed by 0 and the log ratio.
    log_ratio = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    is_capped = col("target") >= max_copies * col("source_size")
    initial_tilt = when(is_capped, log_ratio).otherwise(log_ratio / col("mean_feature"))
    state = sources.withColumns(
        {
            "tilt": initial_tilt,
            "low": least(log_ratio, lit(0.0)),
            "high": greatest(log_ratio, lit(0.0)),
        }
    ).drop("mean_feature")
    for _ in range(_MAX_ITERATIONS):
        state = stage(_newton_step(state, histogram, max_copies))
        if not state.filter(~col("is_solved")).count():
            return state.select("origin", "source_size", "target", "tilt")
    raise ArithmeticError("the rates of the mix did not converge")


def _allocate_extra_copies(candidates: DataFrame) -> DataFrame:
    """Allocate ``extra`` copies by priority while at least half a copy fits the source's ``room``.

    All sources share one range-partitioned sort, so a large source is spread over many tasks.
    """
    ordered = with_cumulative_offsets(
        candidates, ["origin", "priority", "doc_id"], col("size"), "before"
    )
    source_offsets = ordered.groupBy("origin").agg(F.min("before").alias("start"))
    fits_budget = col("before") - col("start") + col("size") / 2 <= col("room")
    return lookup_join(ordered, source_offsets, ["origin"]).select(
        *candidates.columns, fits_budget.alias("extra")
    )


def _with_copy_counts(rates: DataFrame, seed: int) -> DataFrame:
    """Round sampling rates to integer ``copies`` by Pareto sampling (Rosen, 1997).

    Every document gets the integer part of its rate. Extra copies are allocated in a priority order
    that favours large fractional parts, until the source's word count is closest to its target.
    Priorities are bucketed into narrow steps, so only the step in which a source reaches its target
    has to be sorted.
    """
    size, base_copies = col("size"), floor("rate")
    fraction = col("rate") - base_copies
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    log_odds = log(uniform / (1 - uniform)) - log(fraction) + log(1 - fraction)
    step = floor(asinh(log_odds) * _PRIORITY_STEPS)
    prioritised = stage(rates.withColumns({"priority": log_odds, "step": step}))

    source_window = Window.partitionBy("origin")
    shortfall = col("target") - F.sum("settled").over(source_window)
    remaining_budget = (
        shortfall
        - F.sum("offered").over(source_window.orderBy("step"))
        + col("offered")
    )
    candidate_words = when(col("step").isNotNull(), size)
    cutoffs = (
        prioritised.groupBy("origin", "target", "step")
        .agg(
            F.sum(base_copies * size).alias("settled"),
            F.sum(candidate_words).alias("offered"),
        )
        .withColumn("room", remaining_budget)
        .filter(col("offered") > col("room"))
        .groupBy("origin")
        .agg(F.min("step").alias("last_step"), F.max("room").alias("room"))
    )
    with_cutoffs = salted_join(prioritised, cutoffs, ["origin"], "left")
    last_step = coalesce("last_step", lit(math.inf))
    in_last_step = col("step").eqNullSafe(last_step)
    non_boundary_docs = with_cutoffs.filter(~in_last_step).withColumn(
        "extra", col("step") < last_step
    )
    boundary_docs = _allocate_extra_copies(stage(with_cutoffs.filter(in_last_step)))
    copies = base_copies + when(col("extra"), 1).otherwise(0)
    return non_boundary_docs.union(boundary_docs).withColumn(
        "copies", copies.cast("int")
    )


@staged
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, after :func:`deduplicate_by_id`.

    Returns doc_id, source, size (word count), source_size, target, rate, copies and taken (sampled
    word count). The fraction ``share`` of all words is split across sources according to
    ``weights`` (source, weight). A target is capped at ``max_copies`` times its source's size, and
    the excess is redistributed to the other sources by weight. A source's sampled word count
    differs from its target by at most half a document. The result depends only on the input rows
    and ``seed``. During rounding, priority ties are broken by doc_id, and an extra copy is included
    if it leaves the source equally far from its target.

    Null is treated as a regular source. A source with a target of 0, such as one with no weight,
    contributes nothing; in other sources, a document with no words is included once. Because long
    documents affect the word count more, a downsampled source keeps mostly its short documents and
    an upsampled one repeats its long ones. The tilt applies to size ** ``length_power``, so a power
    of 0 treats all lengths equally.
    """
    if share < 0 or max_copies < 1 or length_power < 0:
        raise ValueError(
            "share and length_power must be at least 0, and max_copies at least 1"
        )
    size = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = stage(
        select_texts(deduplicate_by_id(docs), _source_join_key()).select(
            "doc_id", "origin", size
        )
    )
    doc_sizes = doc_sizes.withColumn("feature", F.pow("size", length_power))
    histogram = stage(doc_sizes.groupBy("origin", "size", "feature").count())

    words = col("count") * col("size")
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    sources = histogram.groupBy("origin").agg(
        F.sum(words).alias("source_size"),
        try_divide(F.sum(words * col("feature")), F.sum(words)).alias("mean_feature"),
    )
    weighted_sources = sources.join(
        weights.groupBy(_source_join_key()).agg(weight), "origin", "left"
    )
    targets = _with_targets(
        stage(weighted_sources.fillna(0, ["weight"])), share, max_copies
    )
    docs_with_tilts = salted_join(
        doc_sizes, _with_tilts(targets, histogram, max_copies), ["origin"]
    )
    plan = _with_copy_counts(
        docs_with_tilts.withColumn("rate", _sampling_rate(max_copies)), seed
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        sampled_words,
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the planned number of unchanged copies of each document, after deduplicating by id."""
    copy_counts = plan.filter(col("copies") > 0).select("doc_id", "copies")
    rows = join_documents(deduplicate_by_id(docs), copy_counts)
    return rows.select(inline(array_repeat("row", col("copies"))))
