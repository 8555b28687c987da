"""As-of joins, windowed counts and sessionization over ``event_time``, without range joins.

Joining two event tables on a source and a time range is quadratic for a high-volume source.
Instead, both sides are aggregated to one row per key and second, unioned into a timeline and split
into fixed-width time buckets. Each task therefore processes a bounded number of rows per key,
regardless of skew, and computes every result with a running aggregate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    struct,
    unix_seconds,
    when,
)

from wardlake.functions.times import period_index
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import stack
from wardlake.operators.ordering import label_overlapping_spans

# Bucket width as a multiple of the window width, so 1 in 8 events is copied to an adjacent bucket.
_BUCKET_WIDTH_FACTOR = 8


@dataclass(frozen=True)
class WindowCount:
    """A count of events matching ``where``, from ``first`` to ``last`` seconds after a row.

    Both bounds are inclusive. Negative offsets refer to times before the row.
    """

    first: int
    last: int
    where: Column | None = None


def _with_epoch_second(df: DataFrame) -> DataFrame:
    return df.withColumn("_second", unix_seconds("event_time"))


def _drop_null_keys_and_times(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_epoch_second(df.dropna(subset=[*keys, "event_time"]))


def _cumulative_window(keys: Sequence[str], offset: int) -> WindowSpec:
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy("_second")
    return bucket_window.rangeBetween(Window.unboundedPreceding, offset)


def _evaluate_window_exprs(
    df: DataFrame,
    per_second: DataFrame,
    keys: Sequence[str],
    offset_range: tuple[int, int],
    window_exprs: Mapping[str, Column],
) -> DataFrame:
    """Evaluate window expressions at each row's second, over the events within ``offset_range``."""
    min_offset, max_offset = offset_range
    bucket_width = _BUCKET_WIDTH_FACTOR * (max_offset - min_offset + 1)
    second = col("_second")
    probes = (
        _drop_null_keys_and_times(df, keys)
        .select(*keys, "_second")
        .distinct()
        .withColumns({"_stretch": floor(second / bucket_width), "_asked": lit(True)})
    )
    bucket_ids = sequence(
        floor((second - max_offset) / bucket_width),
        floor((second - min_offset) / bucket_width),
    )
    results = (
        stack([probes, per_second.withColumn("_stretch", explode(bucket_ids))])
        .withColumns(dict(window_exprs))
        .filter("_asked")
        .select(*keys, "_second", *window_exprs)
    )
    joined = lookup_join(_with_epoch_second(df), results, [*keys, "_second"], "left")
    return joined.select(*df.columns, *window_exprs)


def count_events_in_windows(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, WindowCount],
) -> DataFrame:
    """Add one count column per entry in ``counts``. A null key or time never matches and gives 0."""
    per_second = (
        _drop_null_keys_and_times(events, keys)
        .groupBy(*keys, "_second")
        .agg(
            *(
                (F.count("*") if count.where is None else count_if(count.where)).alias(
                    f"_{name}"
                )
                for name, count in counts.items()
            )
        )
    )

    def running_total(name: str, offset: int) -> Column:
        return coalesce(
            F.sum(f"_{name}").over(_cumulative_window(keys, offset)), lit(0)
        )

    # Subtracting two running totals is O(1) per row; a sliding frame is recomputed for every row.
    window_exprs = {
        name: running_total(name, c.last) - running_total(name, c.first - 1)
        for name, c in counts.items()
    }
    offset_range = min(c.first for c in counts.values()), max(
        c.last for c in counts.values()
    )
    return _evaluate_window_exprs(
        df, per_second, keys, offset_range, window_exprs
    ).fillna(0, list(counts))


def asof_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], within: int, tie_break: str
) -> DataFrame:
    """Add the struct ``latest``: the key's latest event at most ``within`` seconds before the row.

    Events in the row's own second are included, and ties within a second go to the greatest
    ``tie_break``. The struct contains the event's non-key columns and is null if there is no match.
    """
    event = struct(*(name for name in events.columns if name not in keys))
    per_second = (
        _drop_null_keys_and_times(events, keys)
        .groupBy(*keys, "_second")
        .agg(max_by(event, tie_break).alias("_event"))
    )
    latest = F.last("_event", ignorenulls=True).over(_cumulative_window(keys, 0))
    age_seconds = unix_seconds("event_time") - unix_seconds("latest.event_time")
    matched = _evaluate_window_exprs(
        df, per_second, keys, (-within, 0), {"latest": latest}
    )
    return matched.withColumn("latest", when(age_seconds <= within, col("latest")))


def sessionize(events: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``session_no``, which increments after each gap of more than ``max_gap`` seconds.

    Events with a null key or time are dropped. A gap within a period of ``max_gap`` seconds cannot
    end a session, so only the first and last event times in each period are compared.
    """
    bucketed = _drop_null_keys_and_times(events, keys).withColumn(
        "_period", period_index("event_time", max_gap)
    )
    spans = bucketed.groupBy(*keys, "_period").agg(
        F.min("_second").alias("_first"), F.max("_second").alias("_last")
    )
    sessions = label_overlapping_spans(spans, keys, "_first", "_last", max_gap).select(
        *keys, "_period", col("run_no").alias("session_no")
    )
    return lookup_join(bucketed, sessions, [*keys, "_period"]).select(
        *events.columns, "session_no"
    )
