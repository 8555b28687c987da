"""Incident timelines for compromised hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.functions.times import truncate_to_seconds
from wardlake.operators.joins import lookup_join, salted_join
from wardlake.operators.keys import stack
from wardlake.operators.ordering import add_row_number
from wardlake.runtime.scratch import materialize
from wardlake.sinks.store import History

_ENDPOINT_COLUMNS = ["src_ip", "dst_ip"]


def _steps(events: DataFrame, detail_col: str) -> DataFrame:
    event_time = truncate_to_seconds("event_time").alias("event_time")
    valid_events = events.dropna(subset=[*_ENDPOINT_COLUMNS, "event_time"])
    return valid_events.select(
        "event_id",
        "row_id",
        *_ENDPOINT_COLUMNS,
        event_time,
        col(detail_col).alias("detail")
    )


def build_break_in_timelines(history: History) -> DataFrame:
    """Build a numbered, chronological event timeline for each compromised host.

    A break-in is a weak-password login from a source IP that attacked any host at or before the
    login time. A host's timeline contains all attacks, requests and logins from its intruders to
    that host, plus its outbound logins to other hosts (lateral movement) from the first break-in
    onward. Events in the same second are ordered by kind: attack, request, login, outbound login.
    """
    attacks = _steps(history.attacks, "attack_type")
    logins = _steps(history.credentials, "username")
    first_seen = F.min("event_time").alias("since")
    at_or_after_first_seen = col("event_time") >= col("since")
    attackers = attacks.groupBy("src_ip").agg(first_seen)
    break_ins = lookup_join(logins, attackers, ["src_ip"]).filter(
        at_or_after_first_seen
    )
    intrusions = materialize(break_ins.groupBy(*_ENDPOINT_COLUMNS).agg(first_seen))
    compromised_hosts = (
        intrusions.groupBy("dst_ip").agg(F.min("since")).toDF("src_ip", "since")
    )

    def filter_intruder_events(events: DataFrame) -> DataFrame:
        intruder_events = salted_join(
            events, intrusions, _ENDPOINT_COLUMNS, "left_semi"
        )
        return intruder_events.withColumn("host_ip", col("dst_ip"))

    outbound_logins = salted_join(
        logins.filter(col("src_ip") != col("dst_ip")), compromised_hosts, ["src_ip"]
    )
    events_by_kind = {
        "attack": filter_intruder_events(attacks),
        "request": filter_intruder_events(_steps(history.requests, "url")),
        "login": filter_intruder_events(logins),
        "onward": outbound_logins.filter(at_or_after_first_seen).withColumn(
            "host_ip", col("src_ip")
        ),
    }
    timeline_events = stack(
        df.withColumns({"kind": lit(kind), "kind_no": lit(kind_no)})
        for kind_no, (kind, df) in enumerate(events_by_kind.items())
    )
    sort_cols = ["event_time", "kind_no", "row_id"]
    timelines = add_row_number(
        materialize(timeline_events), ["host_ip"], sort_cols, "step_no"
    )
    return timelines.select(
        "host_ip",
        "step_no",
        "kind",
        "event_id",
        *_ENDPOINT_COLUMNS,
        "event_time",
        "detail"
    )
