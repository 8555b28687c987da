"""Streaming triage: route and store alerts, then collect the requests of active attackers.

Polls run on five-minute ticks. A record is visible at a tick if it has been delivered and its event
time is within the lookback window. A request is collected if it is visible at the same tick as an
attack alert from the same source IP. Each record is therefore visible for a span of ticks, and the
job performs an interval join on those spans, regardless of which side arrives first or how many
polls a batch contains.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exists,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from wardlake.functions.addresses import is_external
from wardlake.functions.columns import once
from wardlake.functions.times import HOUR, POLL_SECONDS, to_epoch
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import prune_by_key_ranges, stack
from wardlake.operators.ordering import merge_overlapping_spans
from wardlake.runtime.scratch import materialize
from wardlake.runtime.threads import run_concurrently
from wardlake.schemas import ALERT, ARRIVAL_ORDER, AUDIT, FEED_SCHEMAS, SENSOR
from wardlake.sinks.batches import ShardedTable
from wardlake.sinks.store import History, Store
from wardlake.sources.landing import Landing
from wardlake.streaming.job import require_positive_hours
from wardlake.streaming.stepwise import STEP_BYTES, StepwiseJob
from wardlake.triage import alerts, ingest, traffic
from wardlake.triage.journal import BatchJournal

_TICKS_SCHEMA = "first_tick BIGINT, last_tick BIGINT"
_FINAL_STEP = -1


def _poll_tick() -> Column:
    return ceil(col("polled_at").cast("double") / POLL_SECONDS)


def _observe_latest_tick(records: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that captures the latest poll ``tick`` without an extra scan."""
    observation = Observation()
    return records.observe(observation, F.max(_poll_tick()).alias("tick")), observation


def _filter_by_route(routed: DataFrame, route: str) -> DataFrame:
    return routed.filter(col("route") == route)


def _is_span_expired(watermark: int | None) -> Column:
    """Return whether a span ended before ``watermark``, the other feed's latest poll tick."""
    return lit(False) if watermark is None else col("last_tick") < watermark


class TriageJob(StepwiseJob):
    """Populates the :class:`Store` at ``path`` from the alert and audit feeds.

    State covers about one lookback window: attack spans that a later request could still match,
    and pending requests that a later alert could still match. With ``journal``, the job also writes
    notifications and live access logs, which include passwords only if ``reveal`` is set.
    ``with_sensor`` adds the sensor's attacks and findings to the same store and must be chosen
    before the job's first run.
    """

    feeds = (ALERT, AUDIT)

    def __init__(
        self,
        landing: Landing,
        path: str,
        lookback_hours: int = 1,
        *,
        journal: bool = False,
        reveal: bool = False,
        with_sensor: bool = False,
        step_bytes: int = STEP_BYTES,
    ) -> None:
        super().__init__(landing, path, step_bytes)
        if with_sensor:
            self.feeds = (*self.feeds, SENSOR)
        self._lookback_ticks = (
            require_positive_hours(lookback_hours) * HOUR // POLL_SECONDS
        )
        self._store = Store(self.spark, path, keeps_indexes=True)
        self._keeps_journal = journal
        self._reveal = reveal
        self._active = ShardedTable(
            self.spark, f"{path}/state/active", f"src_ip STRING, {_TICKS_SCHEMA}"
        )
        pending_schema = f"{FEED_SCHEMAS[AUDIT]}, {_TICKS_SCHEMA}, is_claimed BOOLEAN"
        last_hour = floor(col("last_tick") * POLL_SECONDS / HOUR)
        self._waiting = ShardedTable(
            self.spark, f"{path}/state/waiting", pending_schema, last_hour
        )

    def _journal(self, step_no: int) -> BatchJournal | None:
        return (
            BatchJournal(self.path, step_no, self._reveal)
            if self._keeps_journal
            else None
        )

    def _with_ticks(self, records: DataFrame) -> DataFrame:
        """Add the first and last tick at which each record is visible, and whether it ever is."""
        spans = records.withColumn(
            "tick", once(to_epoch("event_time") / POLL_SECONDS)
        ).select(
            *records.columns,
            greatest(_poll_tick(), ceil("tick")).alias("first_tick"),
            (floor("tick") + self._lookback_ticks).alias("last_tick"),
        )
        return spans.withColumn("is_seen", col("first_tick") <= col("last_tick"))

    def _active_spans(self, attacks: DataFrame, step_no: int) -> DataFrame:
        """Return the contiguous tick spans during which each source IP has a visible attack."""
        spans = (
            stack(
                [
                    self._active.read(before=step_no),
                    self._with_ticks(attacks).filter("is_seen"),
                ]
            )
            .groupBy("src_ip", "first_tick")
            .agg(F.max("last_tick").alias("last_tick"))
        )
        return merge_overlapping_spans(
            spans, ["src_ip"], "first_tick", "last_tick", max_gap=1
        )

    def _claim(self, requests: DataFrame, active_spans: DataFrame) -> DataFrame:
        """Set ``is_claimed`` on requests whose span overlaps an attack span of the same source IP.

        This is a binned range join: each attack span is assigned to every lookback-sized bin in
        which an overlapping request can start. Spans are disjoint and non-adjacent, so each bin
        holds only a few, regardless of the number of alerts.
        """
        bin_size = self._lookback_ticks
        first = col("first_tick")
        last = col("last_tick")
        bins = sequence(floor(first / bin_size) - 1, floor(last / bin_size))
        binned_spans = (
            active_spans.withColumn("block", explode(bins))
            .groupBy("src_ip", "block")
            .agg(collect_list(struct(first, last)).alias("spans"))
        )
        overlaps = exists(
            "spans", lambda s: (s.first_tick <= last) & (s.last_tick >= first)
        )
        binned_requests = requests.withColumn("block", floor(first / bin_size))
        return (
            lookup_join(binned_requests, binned_spans, ["src_ip", "block"], "left")
            .withColumn(
                "is_claimed", once((col("is_claimed") | overlaps).eqNullSafe(True))
            )
            .select(requests.columns)
        )

    def _route_alerts(self, alert_df: DataFrame) -> tuple[DataFrame, int | None]:
        """Return the alerts that have a ``route`` and the latest poll tick, in a single scan."""
        records, observation = _observe_latest_tick(
            alert_df.withColumn("reason", alerts.unroutable_reason())
        )
        route = (
            when(col("reason").isNotNull(), "reject")
            .when(col("alert_name") == alerts.WEAK_PASSWORD, "weak")
            .when(is_external("src_ip"), "attack")
        )
        routed = records.withColumn("route", once(route)).dropna(subset=["route"])
        return materialize(routed, "route"), observation.get.get("tick")

    def _route_requests(
        self,
        audit_df: DataFrame,
        pending: DataFrame,
        active_spans: DataFrame,
        alert_watermark: int | None,
    ) -> tuple[DataFrame, int | None]:
        """Return rejected, matched and still-matchable requests and the latest poll tick.

        The audit records are scanned only once.
        """
        records, observation = _observe_latest_tick(
            audit_df.withColumn("reason", traffic.get_unroutable_reason())
        )
        is_rejected = col("reason").isNotNull()
        candidates = records.filter(
            is_rejected | traffic.is_loggable() & is_external("src_ip")
        )
        new_requests = self._with_ticks(candidates).filter(is_rejected | col("is_seen"))
        route = when(is_rejected, "reject")
        routed = (
            self._claim(stack([pending, new_requests]), active_spans)
            .filter(
                is_rejected | col("is_claimed") | ~_is_span_expired(alert_watermark)
            )
            .withColumn(
                "route", route.when(col("is_claimed"), "claimed").otherwise("open")
            )
        )
        return materialize(routed, "route"), observation.get.get("tick")

    def _settle(
        self, routed: DataFrame, unchanged_state: DataFrame | None, step_no: int
    ) -> None:
        """Store events whose earliest remaining delivery is matched, and keep the rest pending.

        A matched delivery stays pending while an earlier delivery of the same event could still
        match, because the first arrival takes precedence and stored rows are immutable.
        ``unchanged_state`` holds the pending requests that this step cannot affect; only the
        columns needed for deduplication are read from it.
        """
        requests = deliveries = routed.filter(col("route") != "reject")
        if unchanged_state is not None:
            state_keys = unchanged_state.select(
                "event_id", *ARRIVAL_ORDER, "is_claimed"
            )
            pruned_keys = prune_by_key_ranges(
                state_keys, requests, ["event_id"]
            ).withColumn("route", lit("open"))
            deliveries = stack([requests, pruned_keys])

        def store_matched() -> None:
            matched = ingest.deduplicate_events(deliveries).filter("is_claimed")
            ingest.store_requests(
                self._store, matched, requests, self._journal(step_no)
            )

        def update_pending_state() -> None:
            open_ids = (
                _filter_by_route(deliveries, "open").select("event_id").distinct()
            )
            candidates = materialize(
                lookup_join(deliveries, open_ids, ["event_id"], "left_semi")
            )
            unmatched = ingest.deduplicate_events(candidates).filter(~col("is_claimed"))
            full_rows = candidates.dropna(subset=["last_tick"])
            pending = lookup_join(
                full_rows, unmatched.select("event_id"), ["event_id"], "left_semi"
            )
            if unchanged_state is None:
                self._waiting.replace(step_no, pending)
            else:
                shards = self._waiting.shards_of(pending)
                self._waiting.revise(
                    step_no, lambda current: stack([current, pending]), shards
                )

        run_concurrently(self.spark, store_matched, update_pending_state)

    def _collect_requests(
        self,
        audit_df: DataFrame,
        attacks: DataFrame,
        rejected_alerts: DataFrame,
        alert_watermark: int | None,
        step_no: int,
    ) -> None:
        """Match requests to attack spans, evict expired state and store all rejected records."""
        active_spans = materialize(self._active_spans(attacks, step_no))
        # Only new alerts can match or expire a pending request.
        pending = self._waiting.read(before=step_no)
        to_recheck, unchanged_state = (
            (pending.limit(0), pending) if alert_watermark is None else (pending, None)
        )
        routed, audit_watermark = self._route_requests(
            audit_df, to_recheck, active_spans, alert_watermark
        )
        # Trim span starts, or the span of a continuously active source would grow without bound.
        trimmed_spans = active_spans.withColumn(
            "first_tick", greatest("first_tick", lit(audit_watermark))
        )
        rejected_requests = _filter_by_route(routed, "reject").select(
            *audit_df.columns, "reason"
        )
        run_concurrently(
            self.spark,
            lambda: self._settle(routed, unchanged_state, step_no),
            lambda: self._store.reject(alert=rejected_alerts, audit=rejected_requests),
            lambda: self._active.replace(
                step_no, trimmed_spans.filter(~_is_span_expired(audit_watermark))
            ),
        )

    def step(self, polls: Mapping[str, DataFrame], step_no: int) -> None:
        """Store new alerts and all requests that can now be attributed to an attacker."""
        store = self._store
        journal = self._journal(step_no)
        store.begin_run(step_no + 1)
        routed, watermark = self._route_alerts(polls[ALERT])
        findings = _filter_by_route(routed, "weak")
        candidates = _filter_by_route(routed, "attack")
        attacks = alerts.exclude_known_weak_passwords(
            candidates, findings, store.credentials.known()
        )
        rejected_alerts = _filter_by_route(routed, "reject").select(
            *polls[ALERT].columns, "reason"
        )
        run_concurrently(
            self.spark,
            lambda: self._collect_requests(
                polls[AUDIT], attacks, rejected_alerts, watermark, step_no
            ),
            lambda: ingest.store_alerts(store, candidates, attacks, findings, journal),
        )
        # Sensor reports share the findings and rejects tables with alerts, so write them afterward.
        if SENSOR in self.feeds:
            ingest.merge_sensor_reports(store, polls[SENSOR], store.allowlist.read())

    def close(self) -> None:
        """Flush matched requests that are still blocked by an unresolved earlier delivery."""
        matched = self._waiting.read().filter("is_claimed")
        if not matched.isEmpty():
            # This is the final write, so a newly built index would never be used.
            self._store.requests.keeps_index = False
            journal = self._journal(_FINAL_STEP)
            ingest.store_requests(
                self._store, ingest.deduplicate_events(matched), matched, journal
            )

    def result(self) -> DataFrame:
        """Return all stored events with their table name and arrival sequence number."""
        events = self._store.events(*History._fields, "sensor_attacks")
        return events.select(
            "table_name", "event_id", "arrival_seq", "src_ip", "event_time"
        )
