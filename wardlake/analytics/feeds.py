"""Profiling and data quality metrics for the input feeds."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from wardlake.functions.addresses import address_kind, ip_to_long, is_valid
from wardlake.functions.text import matching_condition_names
from wardlake.functions.times import (
    HOUR,
    POLL_SECONDS,
    from_epoch,
    period_index,
    period_start,
    to_epoch,
    utc_date,
)
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import stack
from wardlake.operators.networks import join_covering_entries
from wardlake.operators.ordering import paginate
from wardlake.operators.time_range import in_utc
from wardlake.runtime.scratch import materialize
from wardlake.schemas import ALERT, ARRIVAL_ORDER, AUDIT, SENSOR
from wardlake.triage.alerts import is_attack_candidate, filter_attacks_with_valid_time
from wardlake.triage.ingest import deduplicate_events

# Maximum number of records that the monitoring platform returns per request.
PAGE_SIZE = 9_999

_LAG_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_LAG_ACCURACY = 10_000
_VERSION_COLUMNS = ("alert_name", "src_ip", "dst_ip", "event_time")


def build_address_inventory(feeds: Iterable[DataFrame]) -> DataFrame:
    """List each distinct IP string in the feeds with its numeric value, kind and counts."""
    endpoints = stack(
        feed.select(posexplode(array("src_ip", "dst_ip")).alias("end", "ip"))
        for feed in feeds
    )
    counts = endpoints.groupBy("ip").agg(
        count_if(col("end") == 0).alias("as_source"),
        count_if(col("end") == 1).alias("as_target"),
    )
    return counts.dropna().select(
        "ip",
        ip_to_long("ip").alias("ip_number"),
        address_kind("ip").alias("ip_kind"),
        "as_source",
        "as_target",
    )


def normalized_times(records: DataFrame, zone: str) -> DataFrame:
    """Parse each event time as local time in ``zone``, a UTC offset or a region ID."""
    parsed = records.select(
        "arrival_seq", to_epoch("event_time", zone).alias("epoch_seconds")
    )
    return parsed.withColumns(
        {
            "local_text": from_epoch("epoch_seconds", zone),
            "utc_text": from_epoch("epoch_seconds"),
        }
    )


def paginate_feeds(
    alerts: DataFrame,
    audit: DataFrame,
    page_size: int = PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Paginate alerts per poll and audit records per source IP, in arrival order.

    A client that fetches only one page would miss every record after page 1.
    """
    by_poll = alerts.select(
        lit(ALERT), unix_micros("polled_at").cast("string"), *ARRIVAL_ORDER
    )
    by_source = audit.select(lit(AUDIT), "src_ip", *ARRIVAL_ORDER)
    records = by_poll.union(by_source).toDF("feed", "group", *ARRIVAL_ORDER)
    paginated = paginate(records, ["feed", "group"], ARRIVAL_ORDER, page_size, page)
    return paginated.select("feed", "arrival_seq", "page_no", "place_no")


def compare_device_detections(alerts: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare event counts and first detection times per attacker between the two devices."""

    def aggregate_detections(feed: str, attacks: DataFrame) -> DataFrame:
        return attacks.groupBy("src_ip").agg(
            count_distinct("event_id").alias(f"{feed}_events"),
            unix_seconds(F.min("event_time")).alias(f"{feed}_first"),
        )

    joined = aggregate_detections(ALERT, filter_attacks_with_valid_time(alerts)).join(
        aggregate_detections(
            SENSOR, filter_attacks_with_valid_time(reports, "category")
        ),
        "src_ip",
        "full",
    )
    alert_first = col("alert_first")
    sensor_first = col("sensor_first")
    seen_by = (
        when(sensor_first.isNull(), ALERT)
        .when(alert_first.isNull(), SENSOR)
        .otherwise("both")
    )
    return joined.fillna(0, ["alert_events", "sensor_events"]).select(
        "src_ip",
        "alert_events",
        "sensor_events",
        seen_by.alias("seen_by"),
        (alert_first - sensor_first).alias("sensor_lead_seconds"),
    )


def find_redelivery_conflicts(alerts: DataFrame) -> DataFrame:
    """Find alerts redelivered with a different name, IP or time, and list the changed fields."""
    keyed_alerts = alerts.dropna(subset=["event_id"])
    # Prefilter on a hash of the raw values: few events differ, and only those are compared by field.
    row_hash = xxhash64(*_VERSION_COLUMNS, *map(isnull, _VERSION_COLUMNS))
    hash_diffs = keyed_alerts.groupBy("event_id").agg(
        (F.min(row_hash) != F.max(row_hash)).alias("differs")
    )
    arrival = struct(*ARRIVAL_ORDER)
    versions = (
        lookup_join(
            keyed_alerts, hash_diffs.filter("differs"), ["event_id"], "left_semi"
        )
        .withColumn("event_time", to_epoch("event_time"))
        .groupBy("event_id", *_VERSION_COLUMNS)
        .agg(
            count("*").alias("count"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
    )
    # Wrap each column in a struct to make the min/max comparison null-safe.
    changed = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in _VERSION_COLUMNS
    }
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("count").alias("deliveries"),
            count("*").alias("versions"),
            matching_condition_names(changed).alias("changed_fields"),
            min_by("alert_name", "first").alias("first_name"),
            max_by("alert_name", "last").alias("last_name"),
        )
        .filter(col("versions") > 1)
    )


def _lag_seconds() -> Column:
    return unix_seconds("polled_at") - to_epoch("event_time")


def _build_poll_schedule(
    polls: DataFrame, feeds: DataFrame, end: datetime | None
) -> DataFrame:
    """Return one row per feed and five-minute interval, from the first observed poll to ``end``."""
    poll_index = period_index("poll_start", POLL_SECONDS)
    first, last = polls.agg(F.min(poll_index), F.max(poll_index)).first()
    last = (
        period_index(lit(in_utc(end)), POLL_SECONDS)
        if end
        else lit(last).cast("bigint")
    )
    poll_indices = when(first <= last, sequence(lit(first).cast("bigint"), last))
    schedule = feeds.select("feed", explode(poll_indices).alias("poll"))
    return schedule.select(
        "feed", timestamp_seconds(col("poll") * POLL_SECONDS).alias("poll_start")
    )


def compute_poll_health(
    records: DataFrame,
    feeds: DataFrame,
    lookback_hours: int = 1,
    end: datetime | None = None,
) -> DataFrame:
    """Compute health metrics per five-minute poll of each feed in ``feeds``, including empty polls.

    The range runs from the earliest poll of any feed to ``end``, which defaults to the latest one.
    ``silent_polls_before`` counts the consecutive empty polls before each poll, so it keeps growing
    while a device is down. A record is late if it is older than the lookback, and unusable if it
    lacks an ID, a parseable time or a valid source IP. A stalled device has no ``new_events``.
    """
    poll_start = period_start("polled_at", POLL_SECONDS).alias("poll_start")
    records = records.select(
        "feed", poll_start, "event_id", "src_ip", _lag_seconds().alias("lag")
    )
    is_unusable = isnull("event_id") | isnull("lag") | ~is_valid("src_ip")
    polls = materialize(
        records.groupBy("feed", "poll_start").agg(
            count("*").alias("records"),
            count_if(col("lag") > lookback_hours * HOUR).alias("late_records"),
            count_if(is_unusable).alias("unusable_records"),
        )
    )
    new_event_counts = (
        records.dropna(subset=["event_id"])
        .groupBy("feed", "event_id")
        .agg(F.min("poll_start").alias("poll_start"))
        .groupBy("feed", "poll_start")
        .agg(count("*").alias("new_events"))
    )
    feed_window = Window.partitionBy("feed").orderBy("poll_start")
    max_nonempty_row = F.max(when(col("records") > 0, col("place")))
    prev_nonempty_row = max_nonempty_row.over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _build_poll_schedule(polls, feeds, end)
        .join(polls, ["feed", "poll_start"], "left")
        .join(new_event_counts, ["feed", "poll_start"], "left")
        .withColumn("place", row_number().over(feed_window).cast("bigint"))
        .withColumn(
            "silent_polls_before",
            col("place") - 1 - coalesce(prev_nonempty_row, lit(0)),
        )
        .drop("place")
        .fillna(0)
    )


def estimate_delivery_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the lag in seconds from event time to first delivery, per feed and poll date.

    Counts are exact. Percentiles are approximate, with a relative rank error up to about 1/10,000.
    """
    lag = _lag_seconds().alias("lag")
    lags = stack(
        deduplicate_events(
            records.dropna(subset=["event_id"]).select("event_id", *ARRIVAL_ORDER, lag)
        ).withColumn("feed", lit(feed))
        for feed, records in feeds.items()
    )
    quantiles = percentile_approx("lag", list(_LAG_QUANTILES.values()), _LAG_ACCURACY)
    return (
        lags.dropna(subset=["lag"])
        .groupBy("feed", utc_date("polled_at").alias("poll_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("lag") > HOUR).alias("over_one_hour"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
        )
    )


def audit_allowlist(allowlist: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the sensor threats suppressed by each allowlist entry, and flag redundant entries.

    An entry is redundant if a larger network contains it or an equivalent entry sorts before it.
    """
    threats = (
        reports.filter(is_attack_candidate("category"))
        .select("src_ip", "event_id")
        .distinct()
    )
    sources = threats.select("src_ip").distinct()
    allowlisted_sources = join_covering_entries(
        sources, ip_to_long("src_ip"), allowlist
    )
    by_entry = lookup_join(threats, allowlisted_sources, ["src_ip"]).groupBy("entry")
    suppressed_counts = by_entry.agg(
        count_distinct("event_id").alias("hidden_events"),
        count_distinct("src_ip").alias("hidden_sources"),
    )

    sort_key = struct("prefix_len", "entry")
    entries = allowlist.select(sort_key.alias("own"), "first_number")
    redundancy = (
        join_covering_entries(entries, col("first_number"), allowlist)
        .groupBy(col("own.entry").alias("own_entry"))
        .agg(bool_or(sort_key < col("own")))
        .toDF("entry", "is_redundant")
    )
    audited = redundancy.join(suppressed_counts, "entry", "left").fillna(0)
    return audited.select("entry", "hidden_events", "hidden_sources", "is_redundant")
