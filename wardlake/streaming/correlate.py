"""Stream-stream interval join of requests to attack alerts on source IP and event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    unix_seconds,
    when,
)

from wardlake.functions.addresses import is_external
from wardlake.functions.times import HOUR, period_index
from wardlake.operators.joins import salted_join
from wardlake.operators.keys import prune_by_key_ranges, stack
from wardlake.runtime.scratch import materialize
from wardlake.runtime.session import column_types
from wardlake.runtime.threads import run_concurrently
from wardlake.schemas import ALERT, AUDIT
from wardlake.sources.landing import Landing
from wardlake.streaming.hourly import HourPartitionedTable, collect_hours_within_margin
from wardlake.streaming.job import StreamJob, require_positive_hours, union_feeds
from wardlake.triage.alerts import filter_attacks_with_valid_time, with_valid_event_time
from wardlake.triage.traffic import is_collected_direction

_ATTACK_TIMES_SCHEMA = "src_ip STRING, event_time TIMESTAMP"
_REQUESTS_SCHEMA = (
    "arrival_seq BIGINT, event_id STRING, src_ip STRING, dst_ip STRING, event_time TIMESTAMP, "
    "http_method STRING, uri STRING"
)


class CorrelateRequestsJob(StreamJob):
    """Appends each delivered request made within ``hours`` of an attack alert from its source IP.

    New requests are matched against attacks in their time window and buffered if unmatched. New
    attacks, however late they arrive, are matched against the buffered requests in their window.
    """

    feeds = (ALERT, AUDIT)

    def __init__(self, landing: Landing, path: str, hours: int = 1) -> None:
        super().__init__(landing, path)
        self._hours = require_positive_hours(hours)
        self._reach = hours * HOUR
        state_path = f"{path}/state"
        self._marks = HourPartitionedTable(
            self.spark,
            f"{state_path}/attacks",
            _ATTACK_TIMES_SCHEMA,
            ["src_ip", "event_time"],
        )
        pending_keys = ["src_ip", "arrival_seq"]
        self._waiting = HourPartitionedTable(
            self.spark, f"{state_path}/waiting", _REQUESTS_SCHEMA, pending_keys
        )
        self._matched = HourPartitionedTable(
            self.spark, f"{path}/requests", _REQUESTS_SCHEMA, ["arrival_seq"]
        )

    def source(self, landing: Landing) -> DataFrame:
        """Return the union of attacks and candidate requests."""
        audit = landing.stream(AUDIT).filter(
            is_collected_direction() & is_external("src_ip")
        )
        requests = with_valid_event_time(audit).select(*column_types(_REQUESTS_SCHEMA))
        attacks = filter_attacks_with_valid_time(landing.stream(ALERT)).select(
            "src_ip", "event_time"
        )
        return union_feeds({AUDIT: requests, ALERT: attacks})

    def _outer_attacks(self, attacks: DataFrame) -> DataFrame:
        """Keep the first and last attack per source IP and time bucket; others add no coverage."""
        by_bucket = attacks.groupBy("src_ip", period_index("event_time", self._reach))
        bounds = by_bucket.agg(
            array(F.min("event_time"), F.max("event_time")).alias("ends")
        )
        return bounds.select(
            "src_ip", explode(array_distinct("ends")).alias("event_time")
        )

    def _judge(self, requests: DataFrame, attack_times: DataFrame) -> DataFrame:
        """Add the ``is_near`` flag using an equi-join with at most one match per request.

        An attack covers its own time bucket, the end of the previous one and the start of the next.
        A bucket's coverage is therefore everything up to ``covered_to`` and from ``covered_from``.
        """
        event_epoch = unix_seconds("event_time")
        bucket = period_index("event_time", self._reach)
        offset = col("step")
        coverage = (
            attack_times.withColumn("step", explode(lit([-1, 0, 1])))
            .groupBy("src_ip", (bucket + offset).alias("period"))
            .agg(
                F.max(when(offset >= 0, event_epoch + self._reach)).alias("covered_to"),
                F.min(when(offset < 0, event_epoch - self._reach)).alias(
                    "covered_from"
                ),
            )
        )
        is_near = (event_epoch <= col("covered_to")) | (
            event_epoch >= col("covered_from")
        )
        bucketed_requests = requests.withColumn("period", bucket)
        return salted_join(
            bucketed_requests, coverage, ["src_ip", "period"], "left"
        ).select(*requests.columns, coalesce(is_near, lit(False)).alias("is_near"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Match the batch's requests and attacks against each other and the stored state."""
        batch = materialize(batch)
        hour_partitions, attack_times = run_concurrently(
            self.spark,
            lambda: collect_hours_within_margin(batch, self._hours),
            lambda: materialize(
                self._outer_attacks(batch.filter(col("feed") == ALERT))
            ),
        )
        requests = batch.filter(col("feed") == AUDIT).drop("feed")
        pending_in_range = self._waiting.during(
            collect_hours_within_margin(attack_times, self._hours)
        )
        pending = prune_by_key_ranges(pending_in_range, attack_times, ["src_ip"])
        flagged = self._judge(
            requests, attack_times.union(self._marks.during(hour_partitions))
        )

        # A retried batch may append its state twice. This is safe: output is deduplicated by key.
        matched_pending = (
            self._judge(pending, attack_times).filter("is_near").distinct()
        )
        matches = stack([flagged.filter("is_near"), matched_pending])
        new_matches = self._matched.unseen_during(
            matches, hour_partitions, stack([requests, pending])
        )
        run_concurrently(
            self.spark,
            lambda: self._matched.append(new_matches),
            lambda: self._waiting.append(flagged.filter(~col("is_near"))),
            lambda: self._marks.append(attack_times),
        )

    def result(self) -> DataFrame:
        """Return all requests matched so far, one row per delivery."""
        return self._matched.during()
