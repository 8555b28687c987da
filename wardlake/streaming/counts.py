"""Streaming count aggregations per time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, when, window

from wardlake.functions.addresses import is_valid
from wardlake.functions.times import DAY, HOUR, POLL_SECONDS, period_index, period_start
from wardlake.operators.joins import salted_join
from wardlake.runtime.scratch import materialize
from wardlake.schemas import AUDIT, SENSOR
from wardlake.sinks.batches import ShardedTable
from wardlake.sources.landing import Landing
from wardlake.sources.lists import parse_address_list, read_lines
from wardlake.streaming.hourly import HourPartitionedTable, collect_hours_within_margin
from wardlake.streaming.job import StreamJob
from wardlake.triage.alerts import with_valid_event_time

_THREATS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, threats BIGINT"
_HITS_SCHEMA = "src_ip STRING, hour_start TIMESTAMP, requests BIGINT, answered BIGINT"
_COUNTED_SCHEMA = "event_id STRING, src_ip STRING, event_time TIMESTAMP, measure STRING"
_DEDUP_KEY = ["event_id", "src_ip", "event_time", "measure"]
_MEASURES = ["requests", "answered"]


class SensorThreatCountsJob(StreamJob):
    """Counts sensor reports per five-minute event-time window, before triage.

    State grows by only 288 counters per day, so no watermark is needed and late reports are
    always counted.
    """

    feeds = (SENSOR,)

    def __init__(self, landing: Landing, path: str) -> None:
        if landing.numbered:
            raise ValueError(
                "Spark keeps this job's counts, so it must find the files itself"
            )
        super().__init__(landing, path)
        day_index = period_index("window_start", DAY)
        self._counts = ShardedTable(
            self.spark, f"{path}/counts", _THREATS_SCHEMA, day_index
        )

    def source(self, landing: Landing) -> DataFrame:
        """Return a stream of the windows whose count has changed."""
        return (
            with_valid_event_time(landing.stream(SENSOR))
            .groupBy(window("event_time", f"{POLL_SECONDS} seconds"))
            .count()
            .select("window.start", "window.end", "count")
            .toDF("window_start", "window_end", "threats")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the changed windows into the output table."""
        # Spark commits aggregation state only if the whole batch is evaluated, even on a retry.
        updates = materialize(batch)

        def upsert(current: DataFrame) -> DataFrame:
            return current.join(updates, "window_start", "left_anti").unionByName(
                updates
            )

        self._counts.revise(batch_id, upsert, self._counts.shards_of(updates))

    def result(self) -> DataFrame:
        """Return the report count for every non-empty window."""
        return self._counts.read()


class BannedSourceHitsJob(StreamJob):
    """Counts distinct requests, total and successful (2xx), per banned IP address and hour.

    The ban list is reloaded for every batch, so changes take effect without a restart.
    """

    feeds = (AUDIT,)

    def __init__(self, landing: Landing, path: str, banlist_file: str) -> None:
        super().__init__(landing, path)
        self._banlist_file = banlist_file
        self._counted = HourPartitionedTable(
            self.spark, f"{path}/state/counted", _COUNTED_SCHEMA, _DEDUP_KEY
        )
        day_index = period_index("hour_start", DAY)
        self._hits = ShardedTable(self.spark, f"{path}/hits", _HITS_SCHEMA, day_index)

    def source(self, landing: Landing) -> DataFrame:
        """Return the requests with a non-null event ID and source IP."""
        requests = landing.stream(AUDIT).dropna(subset=["event_id", "src_ip"])
        return requests.select(
            "arrival_seq", "event_id", "src_ip", "event_time", "status_code"
        )

    def _hits_in(self, batch: DataFrame) -> DataFrame:
        """Return one row per banned-IP event and applicable measure, truncated to the hour."""
        banlist = parse_address_list(read_lines(self.spark, self._banlist_file))
        banned_ips = banlist.filter(is_valid("ip")).toDF("src_ip")
        is_success = bool_or(col("status_code").rlike(r"\A2[0-9]{2}\z"))
        measures = when(is_success, lit(_MEASURES)).otherwise(lit(["requests"]))
        return (
            with_valid_event_time(
                salted_join(batch, banned_ips, ["src_ip"], "left_semi")
            )
            .groupBy(
                "event_id",
                "src_ip",
                period_start("event_time", HOUR).alias("event_time"),
            )
            .agg(explode(measures).alias("measure"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Increment the hourly counts, skipping hits already counted for that hour."""
        hits = materialize(self._hits_in(batch))
        new_hits = self._counted.unseen_during(
            hits, collect_hours_within_margin(hits), hits
        )
        increments = new_hits.groupBy(
            "src_ip", col("event_time").alias("hour_start")
        ).agg(*(count_if(col("measure") == name).alias(name) for name in _MEASURES))

        def merge_counts(current: DataFrame) -> DataFrame:
            grouped = current.unionByName(increments).groupBy("src_ip", "hour_start")
            return grouped.agg(*(F.sum(name).alias(name) for name in _MEASURES))

        # Write counts first: that is idempotent per batch, so a retry only adds the missing keys.
        self._hits.revise(batch_id, merge_counts, self._hits.shards_of(increments))
        self._counted.append(new_hits)

    def result(self) -> DataFrame:
        """Return the counts for every banned IP address and hour with at least one hit."""
        return self._hits.read()
