"""The command line: run a query, a live job or a load."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from shoptide.jobs import (
    audience,
    counts,
    ingest,
    marketing,
    payments,
    profiles,
    rankings,
    repairs,
    timeouts,
    traffic,
    warehouse,
)
from shoptide.plans.catalog import QUERIES
from shoptide.session import build_session
from shoptide.sources.feeds import ORDER_EVENTS, USER_BEHAVIOR
from shoptide.sources.logs import LOGS
from shoptide.sources.scratch import release_workspaces
from shoptide.sources.sinks import write_labelled
from shoptide.streaming.job import EVENTS, LINES, TEXT, StreamConfig

LIVE_JOBS = {
    "hot_items": rankings.hot_items,
    "hot_items_changelog": rankings.hot_items_changelog,
    "hot_pages": rankings.hot_pages,
    "leaderboards": rankings.leaderboards,
    "page_views": traffic.page_views,
    "unique_visitors": traffic.unique_visitors,
    "unique_visitors_bitmap": traffic.unique_visitors_bitmap,
    "daily_visitors": traffic.daily_visitors,
    "visit_sessions": traffic.visit_sessions,
    "dedupe_behavior": traffic.dedupe_behavior,
    "ad_clicks": marketing.ad_clicks,
    "blacklist_warnings": marketing.blacklist_warnings,
    "click_gate": marketing.click_gate,
    "ad_reach": marketing.ad_reach,
    "channel_counts": marketing.channel_counts,
    "order_timeouts": timeouts.order_timeouts,
    "order_outcomes": repairs.order_outcomes,
    "timeout_rate": timeouts.timeout_rate,
    "cart_abandonment": timeouts.cart_abandonment,
    "shopper_profiles": profiles.shopper_profiles,
    "pair_payments": payments.pair_payments,
    "match_payments": payments.match_payments,
    "item_views": counts.item_views,
    "category_activity": counts.category_activity,
    "requests": counts.requests,
    "uncapped_province_clicks": counts.uncapped_province_clicks,
    "channel_receipts": counts.channel_receipts,
}

# Tables that support incremental loads, mapped to their source feed and merge function.
MERGES = {
    "order_status": (ORDER_EVENTS, warehouse.merge_order_events),
    "item_counts": (USER_BEHAVIOR, warehouse.merge_item_counts),
    "visitor_sketches": (USER_BEHAVIOR, audience.merge_hourly_sketches),
}

_LOGS_BY_NAME = {log.events.name: log for log in LOGS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using the given Spark session or one built with the library's defaults."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries_and_jobs()
        return
    try:
        args.run(spark or build_session(f"shoptide {args.command} {args.name}"), args)
    finally:
        release_workspaces()


def _list_queries_and_jobs() -> None:
    print("Queries:")
    for name, query in QUERIES.items():
        print(f"  {name:30} {query.purpose}")
    print("Live jobs:")
    for name, job in LIVE_JOBS.items():
        description = (
            inspect.getdoc(job).splitlines()[0] if inspect.isfunction(job) else job
        )
        print(f"  {name:30} {description}")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name].run(spark, args.data)
    write_labelled(result, args.label or args.name, args.output, preview_rows=args.rows)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    LIVE_JOBS[args.name](spark, _build_stream_config(args), **dict(args.set)).wait()


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    log_format = _LOGS_BY_NAME[args.name]
    if args.checkpoint:
        ingest.ingest_stream(spark, log_format, _build_stream_config(args)).wait()
    elif args.interval or args.max_files_per_batch:
        raise SystemExit("loading as a stream needs --checkpoint")
    else:
        ingest.ingest(spark, log_format, args.source, args.output, args.source_format)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    feed, merge_fn = MERGES[args.name]
    merge_fn(feed.read(spark, args.source), args.table, args.load)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.name == "dashboard":
        inputs = {
            feed.name: feed.load(spark, args.data) for feed in warehouse.DASHBOARD_FEEDS
        }
        warehouse.refresh_dashboard(path=args.table, **inputs)
    else:
        audience.count_new_visitors(
            USER_BEHAVIOR.load(spark, args.data), args.table
        ).orderBy("day").show()


def _build_stream_config(args: argparse.Namespace) -> StreamConfig:
    config_fields = {field.name for field in fields(StreamConfig)}
    return StreamConfig(
        **{name: value for name, value in vars(args).items() if name in config_fields}
    )


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON (e.g. a number or boolean) if possible."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _add_stream_options(
    parser: argparse.ArgumentParser, formats: Sequence[str]
) -> None:
    add_option = parser.add_argument
    add_option("--source", required=True, help="folder in which the input lands")
    add_option(
        "--output", required=True, help="folder for the results and the quarantine"
    )
    add_option(
        "--source-format", choices=formats, default=LINES, help="what the source holds"
    )
    add_option(
        "--interval", help='keep running and look for input this often, e.g. "1 second"'
    )
    add_option(
        "--max-files-per-batch", type=int, help="limit the size of micro-batches"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the queries and live jobs")

    def add_command(
        name: str, handler, choices, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "name", choices=choices, metavar="NAME" if len(choices) > 5 else None
        )
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _run_query, QUERIES, "run a query over a data folder")
    query.add_argument(
        "--data", required=True, help="folder with a <table>.parquet per table"
    )
    query.add_argument(
        "--output", help="folder to write to; without it, the first rows are printed"
    )
    query.add_argument(
        "--label", help="label of the result; by default the query's name"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to print; 0 for all"
    )

    stream = add_command("stream", _run_stream, LIVE_JOBS, "run a live job")
    _add_stream_options(stream, (LINES, TEXT, EVENTS))
    add_option = stream.add_argument
    add_option(
        "--checkpoint", required=True, help="folder for the job's progress and state"
    )
    add_option(
        "--second-source",
        help="folder of the receipts, or of the web log for the leaderboards",
    )
    add_option(
        "--delay", help='how long to wait for rows out of order, e.g. "30 seconds"'
    )
    add_option(
        "--end-of-input",
        action="store_true",
        help="no more input will come: close all windows",
    )
    add_option(
        "--console",
        action="append",
        default=[],
        help="the label of a result to print as well",
    )
    add_option(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a job parameter, e.g. n=20",
    )

    load = add_command(
        "ingest", _run_ingest, _LOGS_BY_NAME, "load a raw log into its typed table"
    )
    _add_stream_options(load, (LINES, TEXT))
    load.add_argument(
        "--checkpoint", help="load as a stream, keeping its progress here"
    )

    merge = add_command(
        "merge", _run_merge, MERGES, "merge a load of events into a stored table"
    )
    merge.add_argument(
        "--source", required=True, help="Parquet folder with the load's events"
    )
    merge.add_argument("--table", required=True, help="folder of the stored table")
    merge.add_argument(
        "--load", help="name of the load; by default derived from its rows"
    )

    refresh = add_command(
        "refresh", _run_refresh, ["dashboard", "new_visitors"], "update a stored report"
    )
    refresh.add_argument(
        "--data", required=True, help="data folder with the whole days to report on"
    )
    refresh.add_argument(
        "--table", required=True, help="folder of the dashboard or the visitor memory"
    )
    return parser
