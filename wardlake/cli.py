"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.times import POLL_SECONDS
from wardlake.plans import exports, store
from wardlake.plans.catalog import JOBS
from wardlake.reports.exports import REPORTS
from wardlake.runtime.session import build_session
from wardlake.sinks.store import Store
from wardlake.sources.landing import Landing
from wardlake.streaming.attackers import (
    AttackerUpsertJob,
    BanPeriodsJob,
    RollingAttackersJob,
)
from wardlake.streaming.correlate import CorrelateRequestsJob
from wardlake.streaming.counts import BannedSourceHitsJob, SensorThreatCountsJob
from wardlake.streaming.dedupe import DedupeAlertsJob
from wardlake.streaming.sensor import SensorTriageJob
from wardlake.streaming.triage import TriageJob
from wardlake.streaming.unpack import UnpackResponsesJob

STREAMING_JOBS = {
    "triage": TriageJob,
    "sensor": SensorTriageJob,
    "unpack": UnpackResponsesJob,
    "dedupe": DedupeAlertsJob,
    "rolling": RollingAttackersJob,
    "correlate": CorrelateRequestsJob,
    "threats": SensorThreatCountsJob,
    "bans": BanPeriodsJob,
    "attackers": AttackerUpsertJob,
    "banned-hits": BannedSourceHitsJob,
}

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_MAX_DISPLAY_ROWS = 50
_MAX_DISPLAY_CHARS = 80


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, object] | None:
    """Return the ``add_argument`` kwargs for a parameter, or None if its type is unsupported."""
    param_type = parameter.annotation
    default = parameter.default
    if is_optional := get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        return {"action": "store_true"}
    if get_origin(param_type) is Sequence:
        (item_type,) = get_args(param_type)
        extra_kwargs = (
            {"required": True} if item_type is datetime else {"default": default}
        )
        return {"nargs": "+", "type": _TYPE_PARSERS[item_type]} | extra_kwargs
    if param_type not in _TYPE_PARSERS:
        return None
    if isinstance(default, date):
        # Override the job's hardcoded date default, which would silently return stale rows.
        fallback = None if is_optional else parameter.empty
        default = datetime.now(UTC) if parameter.name == "end" else fallback
    if default is parameter.empty:
        return {"type": _TYPE_PARSERS[param_type], "required": True}
    return {
        "type": _TYPE_PARSERS[param_type],
        "default": default,
        "help": "default: %(default)s",
    }


def _add_subcommand(
    subparsers: argparse._SubParsersAction, name: str, target: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand with an option per supported ``target`` parameter after the first two."""
    summary = inspect.getdoc(target).partition("\n")[0]
    parser = subparsers.add_parser(
        name, help=summary, description=inspect.getdoc(target)
    )
    options = [
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), **option_kwargs
        ).dest
        for parameter in list(inspect.signature(target).parameters.values())[2:]
        if (option_kwargs := _build_option_kwargs(parameter))
    ]
    parser.set_defaults(target=target, options=options)
    return parser


def _call_target(args: argparse.Namespace, *positional_args: object) -> object:
    return args.target(
        *positional_args, **{name: getattr(args, name) for name in args.options}
    )


def _show_or_save(result: DataFrame, save_path: str | None = None) -> None:
    if save_path:
        result.write.parquet(save_path)
    else:
        result.drop("passwd").show(_MAX_DISPLAY_ROWS, _MAX_DISPLAY_CHARS)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _call_target(args, Landing(spark, args.landing, args.numbered), args.output)
    if args.once:
        job.catch_up()
    else:
        job.start(args.every).awaitTermination()


def _handle_report(spark: SparkSession, args: argparse.Namespace) -> None:
    summary = exports.run_report_actions(
        spark,
        args.data,
        actions=args.actions,
        end=args.end,
        reveal=args.reveal,
        spare_allowlisted=args.spare_allowlisted,
        output=args.output,
    )
    _show_or_save(summary)


def _handle_domains(spark: SparkSession, args: argparse.Namespace) -> None:
    exports.domain_report_from_list(
        spark, args.data, list_file=args.list_file, output=args.output
    )


def _handle_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    sql_params = dict(args.param)
    result = store.adhoc_store_sql(
        spark, args.data, statement=args.statement, parameters=sql_params
    )
    _show_or_save(result, args.save)


def _handle_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    target_store = Store(spark, args.store)
    target_store.compact()
    for table in target_store.tables().values():
        for folder in table.superseded():
            print(f"no longer in use: {folder}")


def _handle_batch_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_save(_call_target(args, spark, args.data), args.save)


def _add_data_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="a data folder or a store")


def _add_save_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Security-alert triage on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    watch = subparsers.add_parser(
        "watch", help="follow the landing folder with a streaming job"
    )
    watch.set_defaults(handler=_watch)
    stream_subparsers = watch.add_subparsers(required=True, metavar="job")
    for name, job in STREAMING_JOBS.items():
        stream = _add_subcommand(stream_subparsers, name, job)
        stream.add_argument("--landing", required=True, help="where the polls land")
        stream.add_argument("--output", required=True, help="this job's own folder")
        stream.add_argument(
            "--every", type=int, default=POLL_SECONDS, help="seconds per batch"
        )
        stream.add_argument(
            "--numbered",
            action="store_true",
            help="ask for the next batch=<n> instead of listing",
        )
        stream.add_argument("--once", action="store_true", help="catch up, then stop")

    report = subparsers.add_parser(
        "report", help="write text reports in the order given"
    )
    report.set_defaults(handler=_handle_report)
    report.add_argument(
        "actions", nargs="+", help=f"hours=N, or one of: {', '.join(REPORTS)}"
    )
    _add_data_argument(report)
    report.add_argument("--output", required=True, help="the folder of the reports")
    report.add_argument(
        "--end",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    report.add_argument("--reveal", action="store_true", help="show passwords in clear")
    report.add_argument(
        "--spare-allowlisted",
        action="store_true",
        help="keep trusted addresses off the blocklist",
    )

    domains = subparsers.add_parser(
        "domains", help="write the domain report for a file of addresses"
    )
    domains.set_defaults(handler=_handle_domains)
    domains.add_argument(
        "list_file", help="one address per line, such as an exported blocklist"
    )
    _add_data_argument(domains)
    domains.add_argument("--output", required=True, help="the folder of the reports")

    sql = subparsers.add_parser("sql", help="run a statement over the stored tables")
    sql.set_defaults(handler=_handle_sql)
    sql.add_argument("statement", help="Spark SQL with :name markers")
    _add_data_argument(sql)
    _add_save_argument(sql)
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    compact = subparsers.add_parser(
        "compact", help="rewrite the appended dates in few files"
    )
    compact.set_defaults(handler=_handle_compact)
    compact.add_argument("store")

    run = subparsers.add_parser("run", help="run any job over a data folder")
    run.set_defaults(handler=_handle_batch_job)
    batch_subparsers = run.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        batch = _add_subcommand(batch_subparsers, name, job)
        _add_data_argument(batch)
        _add_save_argument(batch)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    args.handler(SparkSession.getActiveSession() or build_session(), args)
