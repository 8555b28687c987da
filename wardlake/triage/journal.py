"""Operator-facing output written during ingestion: notices and live access logs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardlake.functions import lines
from wardlake.runtime import files
from wardlake.runtime.session import column_types, empty_dataframe
from wardlake.schemas import ARRIVAL_ORDER
from wardlake.sinks.batches import write_once
from wardlake.sinks.text import write_source_logs

_MESSAGES_SCHEMA = "table_name STRING, event_id STRING, message STRING"
_MESSAGES_PATH = "_by_event/messages"


def build_alert_notices(
    attacks: DataFrame, findings: DataFrame, *, reveal: bool = False
) -> DataFrame:
    """Return (kind, event_id, notice) for new attack alerts and new weak-password alerts."""
    attack_notices = attacks.select(
        lit("attack"), "event_id", lines.format_attack_notice()
    )
    credential_notices = findings.select(
        lit("credential"), "event_id", lines.format_credential_notice(reveal=reveal)
    )
    return attack_notices.union(credential_notices).toDF("kind", "event_id", "notice")


def build_live_log_lines(requests: DataFrame) -> DataFrame:
    """Return the event ID, arrival order, source IP and ``log_line`` of each new audit record."""
    log_line = lines.format_live_request_line().alias("log_line")
    return requests.select("event_id", *ARRIVAL_ORDER, "src_ip", log_line)


@dataclass(frozen=True)
class BatchJournal:
    """The folders ``notices/batch=<id>`` and ``live_logs/batch=<id>`` under ``path``.

    Each is written once, before its events are stored. A batch that is retried after a stop thus
    neither repeats a line nor misses the events that its first attempt had already stored. With
    ``keeps_messages``, each folder also holds its texts as a hidden table, by event.
    """

    path: str
    batch_id: int
    reveal: bool = False
    keeps_messages: bool = False

    def _write(
        self, subdir: str, write_text: Callable[[str], None], messages: DataFrame
    ) -> None:
        def write_batch(batch_dir: str) -> None:
            write_text(batch_dir)
            if self.keeps_messages:
                messages.toDF(*column_types(_MESSAGES_SCHEMA)).write.parquet(
                    f"{batch_dir}/{_MESSAGES_PATH}"
                )

        write_once(
            messages.sparkSession, f"{self.path}/{subdir}", self.batch_id, write_batch
        )

    def write_notices(self, notices: DataFrame) -> None:
        """Write the output of :func:`build_alert_notices` for this batch."""
        table_name = when(col("kind") == "attack", "attacks").otherwise("credentials")
        write_text = notices.select("notice").write.text
        self._write(
            "notices", write_text, notices.select(table_name, "event_id", "notice")
        )

    def write_live_logs(self, log_lines: DataFrame) -> None:
        """Write this batch's :func:`build_live_log_lines` output per source IP, in arrival order."""
        write_text = partial(write_source_logs, log_lines, ARRIVAL_ORDER)
        self._write(
            "live_logs",
            write_text,
            log_lines.select(lit("requests"), "event_id", "log_line"),
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read the (table_name, event_id, message) rows saved by all batches."""
        table_paths = files.glob_paths(
            spark, f"{self.path}/{{notices,live_logs}}/batch=*/{_MESSAGES_PATH}"
        )
        if not table_paths:
            return empty_dataframe(spark, _MESSAGES_SCHEMA)
        return spark.read.schema(_MESSAGES_SCHEMA).parquet(*table_paths)
