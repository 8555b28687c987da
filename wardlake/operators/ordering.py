"""Ordered window operations on groups that may be far too large for a single task.

A window over a whole group runs in a single task. These operators range-partition hot groups into
slices of similar size, evaluate the window per group and slice, and combine the results using one
summary row per slice.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    floor,
    histogram_numeric,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from wardlake.operators.keys import stack
from wardlake.operators.skew import SAMPLE_SEED, target_split_count, find_hot_keys
from wardlake.runtime.scratch import materialize

_SAMPLES_PER_SLICE = 200
# monotonically_increasing_id() stores the partition ID above this many low-order bits.
ROW_BITS = 33
_MAX_TASKS = 1 << 24


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, which is non-decreasing in ``order_by`` and splits hot groups about evenly.

    It is null for other groups. ``order_by`` must list non-null numeric or timestamp columns that
    are jointly unique. Split points are quantiles of the first column. A value frequent enough to
    fill a slice is itself a quantile, and its rows are split further by the next column.
    """
    hot_keys = find_hot_keys(df.select(*keys))
    if not hot_keys:
        return df.withColumn("_slice", lit(None).cast("bigint"))
    num_slices = target_split_count(df.sparkSession)
    value_cols = [f"_value_{name}" for name in order_by]
    bucket_cols = [f"_bucket_{name}" for name in order_by]
    numeric_df = df.withColumns(
        {v: col(name).cast("double") for v, name in zip(value_cols, order_by)}
    )
    fraction = min(_SAMPLES_PER_SLICE * num_slices / hot_keys.rows, 1.0)
    sample = numeric_df.filter(hot_keys.is_hot).sample(fraction, SAMPLE_SEED)
    quantiles = sample.approxQuantile(
        value_cols, [i / num_slices for i in range(num_slices)], 0.5 / num_slices
    )
    splits = [sorted(set(col_quantiles)) or [0.0] for col_quantiles in quantiles]
    bucketed = Bucketizer(
        splitsArray=[[-math.inf, *points, math.inf] for points in splits],
        inputCols=value_cols,
        outputCols=bucket_cols,
    ).transform(numeric_df)

    slice_id = col(bucket_cols[0]).cast("bigint")
    on_split_point = lit(True)
    for value_col, points, next_bucket_col in zip(value_cols, splits, bucket_cols[1:]):
        on_split_point &= col(value_col).isin(points)
        sub_bucket = when(
            on_split_point, col(next_bucket_col).cast("bigint")
        ).otherwise(num_slices + 1)
        slice_id = slice_id * (num_slices + 2) + sub_bucket
    return bucketed.withColumn("_slice", when(hot_keys.is_hot, slice_id)).drop(
        *value_cols, *bucket_cols
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based BIGINT row number per group, ordered by ``order_by``. Null keys form a group."""
    sliced = with_range_slices(df, keys, order_by)
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    # Each offset row holds the row count of earlier slices. Its null sort columns make it sort first.
    offset_rows = (
        sliced.dropna(subset=["_slice"])
        .groupBy(*keys, "_slice")
        .count()
        .select(
            *keys,
            "_slice",
            (F.sum("count").over(group_window) - col("count")).alias("_rows"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    row_number = F.sum("_rows").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        stack([sliced.withColumn("_rows", lit(1)), offset_rows])
        .select(*df.columns, row_number.alias(output_col))
        .dropna(subset=[order_by[0]])
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int
) -> tuple[DataFrame, int]:
    """Materialize rows sorted by a unique key; return them numbered consecutively, and the count."""
    partition_id = shiftright(output_col, ROW_BITS)
    row_index = col(output_col) % (1 << ROW_BITS)
    numbered = df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id()
    )
    # With more bins than possible partitions, the histogram gives exact per-partition row counts.
    observation = Observation()
    histogram = histogram_numeric(partition_id, lit(_MAX_TASKS)).alias("bins")
    materialized = materialize(numbered.observe(observation, histogram))
    counts = {
        partition: int(count) for partition, count in observation.get.get("bins") or []
    }
    partition_sizes = (
        counts.get(partition, 0) for partition in range(max(counts, default=0))
    )
    offsets = lit(list(accumulate(partition_sizes, initial=first)))
    return materialized.withColumn(
        output_col, offsets[partition_id.cast("int")] + row_index
    ), sum(counts.values())


def with_cumulative_offsets(
    df: DataFrame, order_by: Sequence[str], size: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``size`` over all preceding rows in ``order_by``, which must be unique."""
    # Range partition boundaries are sampled, so materialize the result before reading it twice.
    partitioned = materialize(
        df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(size).alias("_total"))
    partition_offset = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    local_offset = (
        F.sum(size).over(Window.partitionBy("_range").orderBy(*order_by)) - size
    )
    offsets_df = broadcast(totals.select("_range", partition_offset.alias("_before")))
    offset = col("_before") + local_offset
    return partitioned.join(offsets_df, "_range").select(
        *df.columns, offset.alias(output_col)
    )


def paginate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    page_size: int,
    page: int | None = None,
) -> DataFrame:
    """Add 1-based ``page_no`` and ``place_no`` per group, filtering to ``page`` if given."""
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("the page size and the page must be at least 1")
    row_index = col("_row_no") - 1
    paged = add_row_number(df, keys, order_by, "_row_no").select(
        *df.columns,
        (floor(row_index / page_size) + 1).cast("int").alias("page_no"),
        (row_index % page_size + 1).cast("int").alias("place_no"),
    )
    return paged if page is None else paged.filter(col("page_no") == page)


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each pair of consecutive rows in a group as the structs ``earlier`` and ``later``."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    sliced = with_range_slices(df, keys, order_by).withColumn(
        "later", struct(*order_by, *other_cols)
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    intra_slice_pairs = sliced.select(
        *keys, lag("later").over(slice_window).alias("earlier"), "later"
    )

    slices = sliced.dropna(subset=["_slice"]).groupBy(*keys, "_slice")
    slice_bounds = slices.agg(
        F.min("later").alias("later"), F.max("later").alias("_last")
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_pairs = slice_bounds.select(
        *keys, lag("_last").over(group_window).alias("earlier"), "later"
    )
    return intra_slice_pairs.unionByName(cross_slice_pairs).filter(
        col("earlier").isNotNull()
    )


def label_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int = 0,
) -> DataFrame:
    """Add ``run_no``, shared by a group's numeric spans that overlap or lie within ``max_gap``.

    Each group is processed in one task, so pre-aggregate events to one span per fixed period.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("_opens_run", col(start_col) - prev_max_end > max_gap)
    return flagged.withColumn("run_no", count_if("_opens_run").over(window)).drop(
        "_opens_run"
    )


def merge_overlapping_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int = 0,
) -> DataFrame:
    """Merge each run found by :func:`label_overlapping_spans` into a single span."""
    runs = label_overlapping_spans(spans, keys, start_col, end_col, max_gap).groupBy(
        *keys, "run_no"
    )
    return runs.agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
    ).drop("run_no")
