"""Export reports as text files, individually or from a list of actions."""

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardlake.functions.text import format_template
from wardlake.operators.keys import stack
from wardlake.operators.networks import exclude_allowlisted
from wardlake.operators.time_range import TimeRange
from wardlake.reports.credentials import build_credential_report
from wardlake.reports.domains import build_domain_report
from wardlake.reports.firewall import build_subnet_blocklist
from wardlake.reports.requests import build_access_log, count_requests_per_attacker
from wardlake.reports.sources import attacker_locations, distinct_sources
from wardlake.runtime.scratch import checkpoint_preserving_order, materialize
from wardlake.runtime.threads import run_concurrently
from wardlake.sinks.store import Store
from wardlake.sinks.text import ReportFolder, sort_log_lines, write_sorted_logs
from wardlake.sources.dataset import Dataset
from wardlake.sources.lookups import (
    filter_rows_with_domain,
    extract_result_rows,
    filter_rows_without_domain,
)

logger = logging.getLogger(__name__)


class ReportRun(NamedTuple):
    """Summary of one report written by :meth:`Exporter.run_actions`."""

    report_no: int
    report: str
    window_hours: int
    entries: int


@dataclass(frozen=True)
class Exporter:
    """Writes a dataset's reports to a directory, overwriting earlier reports of the same type.

    Each report method returns one row per entry written. Passwords are masked unless ``reveal`` is
    set. The blocklist excludes allowlisted IPs only if ``spare_allowlisted`` is set.
    """

    data: Dataset
    folder: ReportFolder
    reveal: bool = False
    spare_allowlisted: bool = False

    def blocklist(self, time_range: TimeRange) -> DataFrame:
        """Write one line per attacker IP."""
        attackers = distinct_sources(self.data.attacks(time_range))
        if self.spare_allowlisted:
            attackers = exclude_allowlisted(attackers, self.data.allowlist())
        return self.folder.write("blocklist", materialize(attackers), "src_ip")

    def subnets(self, time_range: TimeRange) -> DataFrame:
        """Write one line per /24 subnet that contains an attacker."""
        networks = build_subnet_blocklist(self.data.attacks(time_range))
        return self.folder.write("subnets", materialize(networks), "network")

    def geo(self, time_range: TimeRange) -> DataFrame:
        """Write one line per attacker with its geolocation."""
        locations = attacker_locations(self.data.attacks(time_range))
        return self.folder.write("geo", materialize(locations), "report_line")

    def geo_csv(self, time_range: TimeRange) -> DataFrame:
        """Write attacker geolocations as CSV, so commas in place names don't split fields."""
        locations = attacker_locations(self.data.attacks(time_range)).drop(
            "report_line"
        )
        return self.folder.write_csv("geo_csv", materialize(locations))

    def credentials(self, time_range: TimeRange) -> DataFrame:
        """Write one line per weak-password finding."""
        findings = build_credential_report(
            self.data.credentials(time_range), reveal=self.reveal
        )
        return self.folder.write("credentials", findings, "report_line")

    def access_logs(self, time_range: TimeRange) -> DataFrame:
        """Write one log per source IP, plus per-IP and total counts in ``access_log_counts``."""
        access_log = checkpoint_preserving_order(
            sort_log_lines(build_access_log(self.data.requests(time_range)), ["row_id"])
        )
        with self.folder.replacing("access_logs") as path:
            write_sorted_logs(access_log, ["row_id"], path)
        request_counts = count_requests_per_attacker(self.data.requests(), time_range)
        rollup_counts = request_counts.rollup("src_ip").agg(F.sum("requests"))
        lines = (
            rollup_counts.toDF("source", "lines")
            .fillna("total")
            .select(format_template("{source} {lines}"))
        )
        self.folder.write("access_log_counts", lines.toDF("line"), "line")
        return access_log

    def combined_log(self, time_range: TimeRange) -> DataFrame:
        """Write a single log with lines prefixed by source IP, avoiding one directory per IP."""
        access_log = build_access_log(self.data.requests(time_range))
        lines = access_log.orderBy("src_ip", "row_id").select(
            format_template("{src_ip} {log_line}").alias("line")
        )
        self.folder.write("combined_log", lines, "line")
        return access_log

    def domains(self, time_range: TimeRange) -> DataFrame:
        """Write the domain report for the attackers in the time range."""
        return self.domains_of(distinct_sources(self.data.attacks(time_range)))

    def domains_of(self, addresses: DataFrame) -> DataFrame:
        """Write one block per domain hosted on the given IPs; reject rows without a domain."""
        lookups = self.data.lookups()
        result_rows = materialize(extract_result_rows(lookups.pages, addresses))
        report = materialize(
            build_domain_report(
                filter_rows_with_domain(result_rows), lookups.titles, lookups.whois
            )
        )
        sorted_report = report.hint("rebalance", "ip").sortWithinPartitions(
            "ip", "row_no"
        )
        store = Store(self.folder.spark, self.folder.path)
        run_concurrently(
            store.spark,
            lambda: self.folder.write("domains", sorted_report, "report_text"),
            lambda: store.reject(pages=filter_rows_without_domain(result_rows)),
        )
        return report

    def main_reports(self, time_range: TimeRange) -> DataFrame:
        """Write the five main reports concurrently and return (report, entry, report_text) rows."""

        def write_report(
            report_name: str, entry_col: Column | str, text_col: str
        ) -> DataFrame:
            entries = REPORTS[report_name](self, time_range).select(
                lit(report_name), entry_col, text_col
            )
            return entries.toDF("report", "entry", "report_text")

        tasks = [
            partial(write_report, "blocklist", "src_ip", "src_ip"),
            partial(write_report, "geo", "src_ip", "report_line"),
            partial(write_report, "access_logs", "event_id", "log_line"),
            partial(write_report, "credentials", "event_id", "report_line"),
            partial(
                write_report, "domains", format_template("{ip}#{row_no}"), "report_text"
            ),
        ]
        return stack(run_concurrently(self.folder.spark, *tasks))

    def run_actions(self, actions: Iterable[str], end: datetime) -> list[ReportRun]:
        """Write the requested reports in order, each over a lookback window ending at ``end``.

        An action is either a report name or ``hours=<n>``, which sets the window for subsequent
        reports. The default is 0, meaning all time. All actions are validated before any write.
        """
        runs = []
        for report_no, (report_name, hours) in enumerate(
            _plan_reports(actions), start=1
        ):
            entry_count = REPORTS[report_name](
                self, TimeRange.last_hours(hours, end)
            ).count()
            logger.info(
                "wrote %d entries to %s/%s", entry_count, self.folder.path, report_name
            )
            runs.append(ReportRun(report_no, report_name, hours, entry_count))
        return runs


REPORTS: dict[str, Callable[[Exporter, TimeRange], DataFrame]] = {
    "blocklist": Exporter.blocklist,
    "subnets": Exporter.subnets,
    "geo": Exporter.geo,
    "geo_csv": Exporter.geo_csv,
    "credentials": Exporter.credentials,
    "access_logs": Exporter.access_logs,
    "combined_log": Exporter.combined_log,
    "domains": Exporter.domains,
}


def _plan_reports(actions: Iterable[str]) -> list[tuple[str, int]]:
    planned_reports, hours = [], 0
    for action in actions:
        if action in REPORTS:
            planned_reports.append((action, hours))
        elif hours_match := re.fullmatch("hours=([0-9]+)", action):
            hours = int(hours_match[1])
        else:
            raise ValueError(
                f"{action!r} is neither hours=<whole number> nor in {list(REPORTS)}"
            )
    return planned_reports
