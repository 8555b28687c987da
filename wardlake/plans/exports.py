"""Jobs that write text reports to ``output``, overwriting the previous report of the same type.

A report covers the ``hours`` before ``end``; 0 hours means all time.
"""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.operators.numbering import add_row_number_presorted
from wardlake.operators.time_range import TimeRange
from wardlake.plans.defaults import STORE_END
from wardlake.reports import firewall
from wardlake.reports.exports import Exporter
from wardlake.reports.incidents import build_break_in_timelines
from wardlake.runtime.scratch import materialize, resolve_output_folder
from wardlake.sinks.text import ReportFolder
from wardlake.sources.dataset import Dataset
from wardlake.sources.lists import parse_address_list, read_lines

ROUTINE_ACTIONS = (
    "blocklist",
    "hours=24",
    "geo",
    "access_logs",
    "hours=168",
    "credentials",
    "blocklist",
)
_REPORT_RUNS_SCHEMA = pa.schema(
    {
        "report_no": "int32",
        "report": "string",
        "window_hours": "int32",
        "entries": "int64",
    }
)


def _create_exporter(
    spark: SparkSession, data_dir: str, output: str | None, **choices: bool
) -> Exporter:
    folder = ReportFolder(spark, resolve_output_folder(spark, output))
    return Exporter(Dataset(spark, data_dir), folder, **choices)


def export_blocklist(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    end: datetime = STORE_END,
    spare_allowlisted: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export the attacker IP addresses as a firewall blocklist."""
    exporter = _create_exporter(
        spark, data_dir, output, spare_allowlisted=spare_allowlisted
    )
    return exporter.blocklist(TimeRange.last_hours(hours, end))


def export_subnet_blocklist(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 0,
    end: datetime = STORE_END,
    output: str | None = None,
) -> DataFrame:
    """Export the blocklist aggregated to /24 subnets."""
    return _create_exporter(spark, data_dir, output).subnets(
        TimeRange.last_hours(hours, end)
    )


def export_geo_report(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    end: datetime = STORE_END,
    output: str | None = None,
) -> DataFrame:
    """Export one geolocation per attacker."""
    return _create_exporter(spark, data_dir, output).geo(
        TimeRange.last_hours(hours, end)
    )


def export_access_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 0,
    end: datetime = STORE_END,
    output: str | None = None,
) -> DataFrame:
    """Export the stored requests as one access log per attacker."""
    log_lines = _create_exporter(spark, data_dir, output).access_logs(
        TimeRange.last_hours(hours, end)
    )
    numbered_lines = add_row_number_presorted(log_lines, "src_ip", "line_no")
    return numbered_lines.select("src_ip", "line_no", "event_id", "log_line")


def export_weak_credentials(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    end: datetime = STORE_END,
    reveal: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Export the weak-password findings, masking the passwords unless ``reveal`` is set."""
    exporter = _create_exporter(spark, data_dir, output, reveal=reveal)
    return exporter.credentials(TimeRange.last_hours(hours, end))


def export_domain_report(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 0,
    end: datetime = STORE_END,
    output: str | None = None,
) -> DataFrame:
    """Report the domains hosted on attacker IP addresses, with page titles and WHOIS records."""
    return _create_exporter(spark, data_dir, output).domains(
        TimeRange.last_hours(hours, end)
    )


def domain_report_from_list(
    spark: SparkSession,
    data_dir: str,
    *,
    list_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report the domains hosted on the IP addresses in a text file, by default the banlist."""
    exporter = _create_exporter(spark, data_dir, output)
    addresses = parse_address_list(
        read_lines(spark, list_file or exporter.data.list_file("banlist"))
    )
    return exporter.domains_of(addresses).drop("title", "whois_text")


def export_break_in_timelines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export a timeline of the events before and after the login for each compromised host."""
    timelines = materialize(
        build_break_in_timelines(Dataset(spark, data_dir).history())
    )
    folder = ReportFolder(spark, resolve_output_folder(spark, output))
    return folder.write_table(
        "break_in_timelines", timelines.orderBy("host_ip", "step_no")
    )


def run_report_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    actions: Sequence[str] = ROUTINE_ACTIONS,
    end: datetime = STORE_END,
    reveal: bool = False,
    spare_allowlisted: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write the requested reports in order, each using the most recent ``hours=`` setting."""
    exporter = _create_exporter(
        spark, data_dir, output, reveal=reveal, spare_allowlisted=spare_allowlisted
    )
    runs = exporter.run_actions(actions, end)
    summary = pa.Table.from_pylist([run._asdict() for run in runs], _REPORT_RUNS_SCHEMA)
    return spark.createDataFrame(summary)


def blocklist_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    end: datetime = STORE_END,
    output: str | None = None,
) -> DataFrame:
    """Diff the desired blocklist against the firewall's, and write the IPs to add and remove."""
    data = Dataset(spark, data_dir)
    period = TimeRange.last_hours(hours, end)
    verdicts = firewall.reconcile_banlist(
        data.attacks(period), data.allowlist(), data.banlist()
    )
    verdicts = materialize(verdicts)
    folder = ReportFolder(spark, resolve_output_folder(spark, output))
    for verdict in ("add", "remove"):
        folder.write(
            f"blocklist_{verdict}", verdicts.filter(col("verdict") == verdict), "ip"
        )
    return verdicts


def blocklist_cidr_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 0,
    end: datetime = STORE_END,
    output: str | None = None,
) -> DataFrame:
    """Export the minimal set of CIDR rules that blocks exactly the attacker IP addresses."""
    data = Dataset(spark, data_dir)
    period = TimeRange.last_hours(hours, end)
    rules = materialize(
        firewall.build_minimal_cidr_rules(data.attacks(period), data.allowlist())
    )
    ReportFolder(spark, resolve_output_folder(spark, output)).write(
        "blocklist_cidr", rules, "network"
    )
    return rules
