"""Run the warehouse's batch jobs, streams and named queries from the command line."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from comanda.models import queries as model_queries
from comanda.plans import archive, maintenance
from comanda.plans import queries as batch_queries
from comanda.plans.backfill import backfill_deliveries
from comanda.plans.daily_batch import refresh_star, run_daily_batch
from comanda.plans.daily_summary import DAILY_SUMMARY, build_summary, refresh_summary
from comanda.plans.extract import export_sales
from comanda.plans.fact_refresh import refresh_sales_fact
from comanda.plans.history import merge_staging
from comanda.plans.rebuild import Received, rebuild_warehouse
from comanda.plans.staging import load_staging
from comanda.quality import queries as quality_queries
from comanda.quality.audits import DEFAULT_CEILING
from comanda.quality.feed_rules import record_rules
from comanda.reports import queries as report_queries
from comanda.reports.stock import compute_recent_demand
from comanda.reports.views import publish_views
from comanda.session import build_session
from comanda.sources.csv_feeds import FeedStream, stream_feed
from comanda.sources.messages import (
    FILE_FORMATS,
    read_message_files,
    stream_kafka_topic,
    stream_message_files,
)
from comanda.sources.text_files import TextFolder
from comanda.storage import working_copies
from comanda.storage.warehouse import Warehouse
from comanda.streaming import deliveries, monitors, uploads
from comanda.streaming import queries as stream_queries
from comanda.streaming.runner import StreamRun, await_with_progress
from comanda.tables import DELIVERIES, FEEDS, INVENTORY, SALES, Feed

_FEEDS = {feed.name: feed for feed in FEEDS}
_DELIVERY_WRITERS = {
    "first-seen": deliveries.store_first_seen,
    "first-valid": deliveries.store_first_valid,
    "each-status": partial(deliveries.store_first_valid, keys=["pedido_id", "estado"]),
    "all-valid": deliveries.store_all_valid,
    "once-a-week": deliveries.store_once_per_period,
    "with-dead-letters": deliveries.store_with_dead_letters,
    "with-live-summary": monitors.keep_live_summary,
}
_MONITORS = {
    "current-status": monitors.keep_current_status,
    "window-totals": monitors.keep_window_totals,
    "active-orders": monitors.keep_active_orders,
    "overdue-orders": monitors.alert_overdue_orders,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of all `queries` modules that take a session and a snapshot folder."""
    modules = (
        batch_queries,
        report_queries,
        quality_queries,
        stream_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _create_tables(warehouse: Warehouse, _: Namespace) -> None:
    """Create missing tables and columns."""
    maintenance.create_tables(warehouse)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Validate a feed's CSV files and load them into its staging table."""
    feed = _FEEDS[args.feed]
    rules = record_rules(feed) if args.record_rules else None
    files = TextFolder(args.source, args.multiline)
    load_staging(warehouse, feed, files, rules, args.append, args.strict_dates)


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a feed's staging table into its final table."""
    merge_staging(warehouse, _FEEDS[args.feed])


def _star(warehouse: Warehouse, args: Namespace) -> None:
    """Extend the dimensions and rebuild the facts."""
    refresh_star(warehouse, args.run_date)


def _refresh_sales_fact(warehouse: Warehouse, _: Namespace) -> None:
    """Update the sales fact, rewriting only the dates whose history has changed."""
    refresh_sales_fact(warehouse)


def _summary(warehouse: Warehouse, args: Namespace) -> None:
    """After a merge, update the stored daily summary for the staged store-days, or for all."""
    warehouse.ensure(SALES.final, SALES.staging, DAILY_SUMMARY)
    if args.all or warehouse.read(DAILY_SUMMARY).isEmpty():
        build_summary(warehouse)
    else:
        refresh_summary(warehouse, warehouse.read(SALES.staging))


def _views(warehouse: Warehouse, _: Namespace) -> None:
    """Create or replace the six reporting views."""
    publish_views(warehouse)


def _export_sales(warehouse: Warehouse, _: Namespace) -> None:
    """Replace the flat export of the sales star, and print its folder."""
    maintenance.open_for_reading(warehouse)
    print(export_sales(warehouse))


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Run the whole daily batch."""
    inputs = [*_get_feed_folders(args), args.warehouse, args.run_date, args.database]
    run_daily_batch(warehouse.spark, *inputs, ceiling=args.ceiling)


def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Empty the warehouse and fill it again from all files and messages ever received."""
    stored = args.messages and read_message_files(
        warehouse.spark, args.messages, args.format
    )
    events = Received(TextFolder(args.deliveries), stored)
    rebuild_warehouse(
        warehouse, *map(Received, _get_feed_folders(args)), events, args.run_date
    )


def _get_feed_folders(args: Namespace) -> list[TextFolder]:
    return [TextFolder(path, args.multiline) for path in (args.sales, args.inventory)]


def _import_csv(warehouse: Warehouse, args: Namespace) -> None:
    """Import a feed's archived CSV files, each by its own header."""
    archive.import_csv_files(warehouse, _FEEDS[args.feed], TextFolder(args.source))


def _import_json(warehouse: Warehouse, args: Namespace) -> None:
    """Import archived files that each hold a JSON array of delivery events."""
    archive.import_json_files(warehouse, TextFolder(args.source))


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Catch the delivery table up from stored messages."""
    backfill_deliveries(
        warehouse, read_message_files(warehouse.spark, args.source, args.format)
    )


def _compact_deliveries(warehouse: Warehouse, _: Namespace) -> None:
    """Merge the small files of the delivery table, while its stream is stopped."""
    maintenance.compact(warehouse, DELIVERIES)


def _compact_history(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the small files that uploads left in a final table, while its stream is stopped."""
    maintenance.compact(warehouse, _FEEDS[args.feed].final, args.since)


def _reset(warehouse: Warehouse, _: Namespace) -> None:
    """Delete all rows of the ten warehouse tables."""
    maintenance.reset_with_report(warehouse).orderBy("table_name").show()


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query over the warehouse's tables and views."""
    maintenance.open_for_reading(warehouse)
    catalog = warehouse.spark.catalog
    earlier = catalog.currentDatabase()
    catalog.setCurrentDatabase(warehouse.database)
    try:
        _output_result(warehouse.spark.sql(args.statement), args)
    finally:
        catalog.setCurrentDatabase(earlier)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _read_message_stream(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.kafka:
        return stream_kafka_topic(warehouse.spark, args.kafka, args.source)
    return stream_message_files(
        warehouse.spark, args.source, args.format, args.files_per_batch
    )


def _read_upload_stream(
    warehouse: Warehouse, args: Namespace, feed: Feed
) -> FeedStream:
    folder = TextFolder(args.source, args.multiline)
    return stream_feed(warehouse.spark, folder, feed, args.files_per_batch)


def _build_stream_run(warehouse: Warehouse, args: Namespace) -> StreamRun:
    return StreamRun(warehouse, args.checkpoint, args.interval)


def _stream_deliveries(warehouse: Warehouse, args: Namespace) -> None:
    """Stream delivery messages into a table."""
    job = _DELIVERY_WRITERS[args.keep]
    if job is deliveries.store_with_dead_letters:
        job = partial(job, memory=args.memory)
    await_with_progress(
        job(
            _read_message_stream(warehouse, args),
            _build_stream_run(warehouse, args),
            DELIVERIES.named(args.table),
        )
    )


def _stream_monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Keep live figures or alerts on delivery orders."""
    await_with_progress(
        _MONITORS[args.monitor](
            _read_message_stream(warehouse, args), _build_stream_run(warehouse, args)
        )
    )


def _stream_gate(warehouse: Warehouse, args: Namespace) -> None:
    """Check posted delivery events and pass the complete ones on as JSON lines."""
    requests = _read_message_stream(warehouse, args)
    await_with_progress(
        deliveries.gate_requests(
            requests, _build_stream_run(warehouse, args), args.outgoing, args.memory
        )
    )


def _stream_uploads(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a feed's CSV files into its final table as they arrive."""
    feed = _FEEDS[args.feed]
    await_with_progress(
        uploads.merge_uploads(
            _read_upload_stream(warehouse, args, feed),
            _build_stream_run(warehouse, args),
            feed,
        )
    )


def _stream_low_stock(warehouse: Warehouse, args: Namespace) -> None:
    """Alert on arriving stock counts that cover less than two days of recent demand."""
    warehouse.register(SALES.final)
    demand = compute_recent_demand(
        warehouse.read(SALES.final), args.run_date - timedelta(days=1)
    )
    files = _read_upload_stream(warehouse, args, INVENTORY)
    await_with_progress(
        uploads.alert_low_stock(files, _build_stream_run(warehouse, args), demand)
    )


def _parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict:
    """Read `name=value` texts as the query's optional parameters, typed like their defaults."""
    readers = {date: date.fromisoformat, datetime: datetime.fromisoformat, int: float}
    _, _, *optional = inspect.signature(query).parameters.values()
    kinds = {parameter.name: type(parameter.default) for parameter in optional}
    given = dict(assignment.partition("=")[::2] for assignment in assignments)
    if not given.keys() <= kinds.keys():
        raise ValueError(
            f"{query.__name__} takes {', '.join(kinds) or 'no parameters'}"
        )
    return {name: readers[kinds[name]](text) for name, text in given.items()}


def _build_parser() -> ArgumentParser:
    (
        place,
        feed,
        feeds,
        source,
        dated,
        csv,
        stored,
        stream,
        queue,
        memory,
        sure,
        result,
    ) = (ArgumentParser(add_help=False) for _ in range(12))
    place.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    place.add_argument("--database", default="comanda", help="its name in the catalog")
    feed.add_argument("feed", choices=_FEEDS)
    feeds.add_argument("--sales", required=True, help="folder with the sales CSV files")
    feeds.add_argument(
        "--inventory", required=True, help="folder with the inventory CSV files"
    )
    source.add_argument("source", help="folder or URI to read")
    dated.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    csv.add_argument(
        "--multiline", action="store_true", help="quoted cells may span lines"
    )
    stored.add_argument("--format", default="parquet", choices=FILE_FORMATS)
    stream.add_argument(
        "--checkpoint", required=True, help="where the stream saves its progress"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; default: catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)
    queue.add_argument(
        "--kafka", metavar="SERVERS", help="read the source as a Kafka topic"
    )
    memory.add_argument(
        "--message-days",
        dest="memory",
        type=lambda days: timedelta(days=float(days)),
        help="how long the gate or dead letters remember a message; default: for good",
    )
    sure.add_argument("--yes", action="store_true", required=True, help="really do it")
    result.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    result.add_argument(
        "--rows", type=int, default=report_queries.PAGE_SIZE, help="rows to print"
    )
    messages = (source, stored, stream, queue)

    parser = ArgumentParser(prog="comanda", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(action: Callable[[Warehouse, Namespace], None], *options) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, parents=[place, *options], help=action.__doc__
        )
        command.set_defaults(action=action)
        return command

    daily = add(_daily, feeds, dated, csv)
    daily.add_argument(
        "--ceiling", type=float, default=DEFAULT_CEILING, help="review sales from"
    )
    add(_create_tables)
    load = add(_load, feed, source, csv)
    load.add_argument(
        "--record-rules", action="store_true", help="apply the stricter rules"
    )
    load.add_argument(
        "--strict-dates", action="store_true", help="fail on any unreadable date"
    )
    load.add_argument(
        "--append", action="store_true", help="keep the rows already staged"
    )
    add(_merge, feed)
    add(_star, dated)
    add(_refresh_sales_fact)
    add(_summary).add_argument(
        "--all", action="store_true", help="summarise the whole history"
    )
    add(_views)
    add(_export_sales)
    add(_import_csv, feed, source)
    add(_import_json, source)
    add(_backfill, source, stored)
    add(_compact_deliveries)
    compact = add(_compact_history, feed)
    compact.add_argument(
        "--since", type=date.fromisoformat, help="first date; by default all"
    )
    add(_reset, sure)
    rebuild = add(_rebuild, feeds, dated, csv, stored, sure)
    rebuild.add_argument(
        "--deliveries", required=True, help="folder with JSON arrays of events"
    )
    rebuild.add_argument("--messages", help="folder with stored messages")
    add(_sql, result).add_argument("statement")
    storing = add(_stream_deliveries, *messages, memory)
    storing.add_argument("--keep", choices=_DELIVERY_WRITERS, default="first-seen")
    storing.add_argument("--table", default=DELIVERIES.name)
    add(_stream_monitor, *messages).add_argument(
        "--monitor", choices=_MONITORS, required=True
    )
    add(_stream_gate, *messages, memory).add_argument("--outgoing", required=True)
    add(_stream_uploads, feed, source, csv, stream)
    add(_stream_low_stock, source, csv, stream, dated)

    commands.add_parser("queries", help="List the named queries.")
    query = commands.add_parser("query", parents=[result], help="Run a named query.")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("folder", help="a snapshot or a warehouse; it is only read")
    query.add_argument(
        "--set", nargs="+", default=(), metavar="NAME=VALUE", help="its parameters"
    )
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "queries":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("comanda").setLevel(logging.INFO)
    if args.command != "query":
        args.action(
            Warehouse(_get_or_create_session(), args.warehouse, args.database), args
        )
        return

    query = discover_queries()[args.name]
    try:
        parameters = _parse_query_parameters(query, args.set)
    except ValueError as error:
        parser.error(str(error))
    try:
        _output_result(query(_get_or_create_session(), args.folder, **parameters), args)
    finally:
        working_copies.drop_registered_databases(_get_or_create_session())
