"""Command-line interface. Each command maps to a job function, with options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.jobs import archive, dashboard, database, feed, history, recovery, store
from forecourt.models import anomalies, forecast, price_factors, segments
from forecourt.queries.catalog import discover_queries
from forecourt.runtime.scratch import scratch_scope
from forecourt.session import build_session
from forecourt.sources.commits import Commit, publish
from forecourt.sources.database import Database
from forecourt.sources.store_views import ensure_tables
from forecourt.streaming import (
    audit,
    boards,
    cleaner,
    enrichment,
    gatherer,
    ingester,
    series,
    subscribers,
)
from forecourt.streaming.dashboard import start_dashboard
from forecourt.streaming.live_system import start_live_system, start_publishers
from forecourt.streaming.runner import Intake, Source, await_termination
from forecourt.streaming.sinks import FolderSink, Sink


@scratch_scope()
def run_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str | None = None
) -> Commit | None:
    """Run a named query on a directory of tables and either write the result or show its first rows."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name}; the command {_LIST_QUERIES} shows them all"
        )
    result = queries[name](spark, input_dir)
    return (
        publish(spark, output_dir, {name: result})
        if output_dir
        else result.show(truncate=40)
    )


def run_sql(
    spark: SparkSession,
    store_dir: str,
    sql: str,
    parameters: Sequence[str] = (),
    output_dir: str | None = None,
) -> Commit | None:
    """Run SQL on the store's `station`, `price` and `all_price`, and either write the result or show its first rows.

    Each parameter has the form `name=text` and is bound to the `:name` placeholder in the query.
    """
    result = store.query_store(
        spark, store_dir, sql, dict(pair.split("=", 1) for pair in parameters)
    )
    return (
        publish(spark, output_dir, {"result": result})
        if output_dir
        else result.show(truncate=40)
    )


COMMANDS: dict[str, Callable[..., Any]] = {
    "load-exports": history.load_exports,
    "import-exports": history.import_exports,
    "bucket-history": history.bucket_history,
    "export-store": history.export_store,
    "preview-inputs": history.preview_inputs,
    "analyse-history": history.analyse_history,
    "analyse-market": history.analyse_market,
    "analyse-weeks": history.analyse_weeks,
    "gather": gatherer.start_gatherer,
    "clean": cleaner.start_cleaner,
    "ingest": ingester.start_ingester,
    "live-dashboard": start_dashboard,
    "live-system": start_live_system,
    "publish-topics": start_publishers,
    "catch-up": subscribers.catch_up,
    "work-off-backlog": ingester.start_backlog,
    "feed-to-store": ingester.start_feed_to_store,
    "snapshots-to-store": ingester.start_snapshots_to_store,
    "gate-by-series": cleaner.start_series_gate,
    "enrich": enrichment.start_enricher,
    "release-orphans": enrichment.start_orphan_release,
    "price-series": series.start_price_series,
    "same-day-series": series.start_same_day_series,
    "price-board": boards.start_price_board,
    "hourly-prices": boards.start_hourly_prices,
    "audit": audit.start_audit,
    "append-snapshots": feed.append_snapshots,
    "validate-prices": feed.validate_prices,
    "validate-stations": feed.validate_stations,
    "account-for-messages": feed.account_for_messages,
    "report-orphans": feed.report_orphans,
    "export-combined-log": feed.export_combined_log,
    "trace-stations": feed.trace_stations,
    "load-store": store.load_store,
    "merge-stations": store.merge_stations,
    "merge-prices": store.merge_prices,
    "compact-store": store.compact_store,
    "roll-over": archive.roll_over,
    "archive-corrections": archive.archive_corrections,
    "merge-with-rollover": store.merge_with_rollover,
    "recover-prices": recovery.recover_prices,
    "ensure-tables": ensure_tables,
    "sql": run_sql,
    "check-store": store.check_store,
    "take-inventory": store.take_inventory,
    "refresh-daily-summary": store.refresh_daily_summary,
    "sketch-stations": store.sketch_stations,
    "build-dashboard": dashboard.build_dashboard,
    "export-database": database.export_database,
    "copy-raw-tables": database.copy_raw_tables,
    "train-price-model": price_factors.train_price_model,
    "forecast": forecast.forecast_closing_prices,
    "segment-stations": segments.segment_stations,
    "score-anomalies": anomalies.score_anomalies,
    "query": run_query,
}

_LIST_QUERIES = "list-queries"
_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then await termination of a streaming job or print the output path of a batch job."""
    args = build_parser().parse_args(argv)
    if args.command == _LIST_QUERIES:
        print(
            "\n".join(
                f"{name}: {_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
        return
    job = COMMANDS[args.command]
    job_kwargs = {
        parameter.name: _value_of(parameter, args) for parameter in _parameters(job)
    }
    result = job(build_session(args.master), **job_kwargs)
    if isinstance(result, StreamingQuery | list):
        await_termination(result)
    elif isinstance(result, Commit):
        print(result.path)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Retail fuel price analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _parameters(job):
            _add_options(subparser, parameter)
    subparsers.add_parser(_LIST_QUERIES, help="Say what each named query returns.")
    return parser


def _summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    default = parameter.default
    if annotation is Intake:
        trigger_group = parser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--interval-seconds",
            type=float,
            default=default.interval_seconds,
            help="keep running, at this pace",
        )
        trigger_group.add_argument(
            "--once",
            action="store_true",
            help="work through what has landed, then stop",
        )
        parser.add_argument(
            "--max-records",
            type=int,
            default=default.max_records,
            help="the most to take at a time",
        )
        parser.add_argument(
            "--max-bytes",
            type=int,
            default=default.max_bytes,
            help="the most to admit to a batch",
        )
        parser.add_argument(
            "--accept-late",
            action="store_true",
            help="take input that lies behind what is committed",
        )
        parser.add_argument(
            "--format", choices=["parquet", "json", "text"], default=default.format
        )
    elif annotation == Source:
        parser.add_argument("--input-dir", dest=parameter.name, required=True)
    elif Sink in (annotation, *get_args(annotation)):
        parser.add_argument(
            "--sink-dir",
            dest=parameter.name,
            type=FolderSink,
            required=default is parameter.empty,
        )
    elif annotation is Database:
        parser.add_argument("--database-url", required=True, help="a JDBC URL")
        parser.add_argument(
            "--database-properties",
            type=Path,
            help="a JSON file of settings, such as the password",
        )
        parser.add_argument("--connections", type=int, default=Database.connections)
    else:
        if isinstance(annotation, UnionType):
            (annotation,) = set(get_args(annotation)) - {NoneType}
        if annotation is bool:
            type_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            type_kwargs = (
                {"nargs": "*"}
                if get_origin(annotation) is Sequence
                else {"type": _PARSERS.get(annotation, annotation)}
            )
        default_kwargs = (
            {"required": True}
            if default is parameter.empty
            else {"default": default, "help": f"default: {default}"}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
        )


def _value_of(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    if parameter.annotation is Intake:
        interval = None if args.once else args.interval_seconds
        return Intake(
            interval, args.max_records, args.format, args.accept_late, args.max_bytes
        )
    if parameter.annotation is Database:
        properties = (
            json.loads(args.database_properties.read_text())
            if args.database_properties
            else {}
        )
        return Database(args.database_url, properties, args.connections)
    return getattr(args, parameter.name)
