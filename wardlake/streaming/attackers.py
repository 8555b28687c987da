"""Streaming attacker views. Alerts are classified independently, without the stored credentials."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from wardlake.functions.times import (
    DAY,
    HOUR,
    POLL_SECONDS,
    parse_time,
    period_index,
    truncate_to_seconds,
)
from wardlake.operators.keys import stack
from wardlake.operators.ordering import merge_overlapping_spans
from wardlake.runtime.scratch import materialize
from wardlake.schemas import ALERT, ARRIVAL_ORDER
from wardlake.sinks.batches import ShardedTable
from wardlake.sinks.tables import Table
from wardlake.sources.landing import Landing
from wardlake.streaming.job import StreamJob, require_positive_hours
from wardlake.triage.alerts import is_attack_candidate, filter_attacks_with_valid_time
from wardlake.triage.ingest import deduplicate_events

_WINDOWS_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, src_ip STRING, last_seen TIMESTAMP"
)
_BANS_SCHEMA = "src_ip STRING, ban_start TIMESTAMP, ban_end TIMESTAMP"
_PROFILES_SCHEMA = "src_ip STRING, attacks BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, last_type STRING"
_BEFORE_FIRST_BATCH = -1
_MAX_COMPACTION_LEVEL = 8


class RollingAttackersJob(StreamJob):
    """Tracks attackers' last-seen times in windows of ``hours`` that slide by one poll interval."""

    feeds = (ALERT,)

    def __init__(self, landing: Landing, path: str, hours: int = 1) -> None:
        super().__init__(landing, path)
        self._hours = require_positive_hours(hours)
        day = period_index("window_start", DAY)
        self._windows = ShardedTable(
            self.spark, f"{path}/windows", _WINDOWS_SCHEMA, day
        )

    def source(self, landing: Landing) -> DataFrame:
        """Return the source IP and event time of each attack."""
        return filter_attacks_with_valid_time(landing.stream(ALERT)).select(
            "src_ip", "event_time"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's attacks into the windows table, sharded by window start date."""
        # Pre-aggregate to one row per source IP and slide interval before exploding into windows.
        by_slide = batch.groupBy(
            "src_ip", period_index("event_time", POLL_SECONDS).alias("slide")
        )
        updates = (
            materialize(by_slide.agg(F.max("event_time").alias("last_seen")))
            .select(
                "*",
                window("last_seen", f"{self._hours} hours", f"{POLL_SECONDS} seconds"),
            )
            .select("window.start", "window.end", "src_ip", "last_seen")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
        )

        def merge(existing: DataFrame) -> DataFrame:
            grouped = existing.unionByName(updates).groupBy(
                "window_start", "window_end", "src_ip"
            )
            return grouped.agg(F.max("last_seen").alias("last_seen"))

        self._windows.revise(batch_id, merge, self._windows.shards_of(updates))

    def result(self) -> DataFrame:
        """Return each window's attackers."""
        return self._windows.read()


class BanPeriodsJob(StreamJob):
    """Tracks bans of ``hours`` per attack, merging an attacker's overlapping or adjacent bans."""

    feeds = (ALERT,)

    def __init__(self, landing: Landing, path: str, hours: int = 24) -> None:
        super().__init__(landing, path)
        self._length = require_positive_hours(hours) * HOUR
        self._bans = ShardedTable(
            self.spark, f"{path}/bans", _BANS_SCHEMA, period_index("ban_end", DAY)
        )

    def source(self, landing: Landing) -> DataFrame:
        """Return the source IP and event time of each attack."""
        return filter_attacks_with_valid_time(landing.stream(ALERT)).select(
            "src_ip", "event_time"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Extend, merge or insert bans. Bans expired before the batch's first day are not read."""
        event_epoch = unix_seconds("event_time")
        new_bans = materialize(
            batch.groupBy("src_ip", period_index("event_time", self._length))
            .agg(
                F.min(event_epoch).alias("start"),
                (F.max(event_epoch) + self._length).alias("end"),
            )
            .select("src_ip", "start", "end")
        )
        min_start = new_bans.agg(F.min("start")).first()[0]
        if min_start is None:
            return

        def merge(existing: DataFrame) -> DataFrame:
            existing_bans = existing.select(
                "src_ip", unix_seconds("ban_start"), unix_seconds("ban_end")
            )
            return merge_overlapping_spans(
                new_bans.union(existing_bans), ["src_ip"], "start", "end"
            ).select(
                "src_ip",
                timestamp_seconds("start").alias("ban_start"),
                timestamp_seconds("end").alias("ban_end"),
            )

        self._bans.revise(batch_id, merge, range(min_start // DAY, sys.maxsize))

    def result(self) -> DataFrame:
        """Return all bans, both expired and active."""
        return self._bans.read()


def _to_profiles(attacks: DataFrame) -> DataFrame:
    """Convert each attack into a single-attack profile of its source IP."""
    event_time = truncate_to_seconds("event_time")
    return attacks.dropna(subset=["src_ip"]).select(
        "src_ip",
        lit(1).alias("attacks"),
        event_time.alias("first_seen"),
        event_time.alias("last_seen"),
        when(event_time.isNotNull(), col("attack_type")).alias("last_type"),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    latest_first_sort_key = struct(
        isnull("last_seen"),
        -unix_seconds("last_seen"),
        isnull("last_type"),
        "last_type",
    )
    return profiles.groupBy("src_ip").agg(
        F.sum("attacks").alias("attacks"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        min_by("last_type", latest_first_sort_key).alias("last_type"),
    )


class AttackerUpsertJob(StreamJob):
    """Maintains one current row per attacker, counting each event exactly once.

    Each batch writes partial profiles for its own attacks only, and these are merged on read.
    Profiles are compacted into higher levels, LSM-style, following the carries of a binary counter.
    This keeps reads cheap, and only every 256th batch rewrites all attackers.
    """

    feeds = (ALERT,)

    def __init__(self, landing: Landing, path: str) -> None:
        super().__init__(landing, path)
        schema = f"{_PROFILES_SCHEMA}, level INT"
        self._attackers = ShardedTable(
            self.spark, f"{path}/attackers", schema, col("level")
        )
        self._counted = Table(
            self.spark, f"{path}/state/counted", "event_id STRING", ["event_id"]
        )

    def _add(self, batch_id: int, attacks: DataFrame) -> None:
        level_bits = (batch_id - _BEFORE_FIRST_BATCH) | 1 << _MAX_COMPACTION_LEVEL
        level = (level_bits & -level_bits).bit_length() - 1

        def merge(existing: DataFrame) -> DataFrame:
            merged = _merge_profiles(stack([existing, _to_profiles(attacks)]))
            return merged.withColumn("level", lit(level))

        self._attackers.revise(batch_id, merge, range(level + 1), pack_by="src_ip")

    def start_from(self, stored_attacks: DataFrame) -> None:
        """Seed the state from previously stored attacks. No-op if the job has already started."""
        if not self._counted.exists():
            self._add(_BEFORE_FIRST_BATCH, stored_attacks)
            self._counted.replace(stored_attacks)

    def source(self, landing: Landing) -> DataFrame:
        """Return all attack records, including duplicate deliveries."""
        attacks = landing.stream(ALERT).filter(is_attack_candidate())
        return attacks.select(
            "event_id",
            *ARRIVAL_ORDER,
            "src_ip",
            parse_time("event_time").alias("event_time"),
            col("alert_name").alias("attack_type"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert attacker profiles from the batch's new events."""
        events = materialize(deduplicate_events(batch))
        new_events = self._counted.unseen(events, events)
        # Write profiles first: that is idempotent per batch, so a retry only adds the missing ids.
        self._add(batch_id, new_events)
        self._counted.append(new_events)

    def result(self) -> DataFrame:
        """Return each attacker's attack count, first and last seen times and latest attack type."""
        return _merge_profiles(self._attackers.read())
