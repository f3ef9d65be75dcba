"""Run a web shop's bronze, silver and gold warehouse on Spark.

Start with 'init' or 'batch'. A stopped command can simply be run again. The exit status is 1 if a
data test failed or a delivery was refused, so that a scheduler marks the run as failed.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierhouse.functions import utc
from tierhouse.plans import batch, events
from tierhouse.plans.compaction import compact
from tierhouse.plans.incremental import DailyModel
from tierhouse.plans.models import Model
from tierhouse.plans.refresh import OK, Run, refresh
from tierhouse.plans.shop import ALL_MODELS, with_best_effort_times
from tierhouse.queries.registry import QUERIES
from tierhouse.session import build_session
from tierhouse.sources import messages, schemas
from tierhouse.sources.catalog import register_views
from tierhouse.sources.deliveries import Delivery, Load
from tierhouse.sources.warehouse import Warehouse
from tierhouse.streaming.carts import start_cart_matching
from tierhouse.streaming.monitor import start_monitor
from tierhouse.streaming.realtime import start_landing, start_realtime

SHOWN_ROWS = 50

Command = Callable[[SparkSession, Namespace], int | None]

_DAILY_MARTS = {
    model.table.name: model for model in ALL_MODELS if isinstance(model, DailyModel)
}
_MESSAGE_FORMATS = {
    "json": messages.stream_json_lines,
    "parquet": messages.stream_parquet,
}
_STREAM_JOBS = {
    "realtime": start_realtime,
    "landing": start_landing,
    "monitor": start_monitor,
    "carts": start_cart_matching,
}

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in a new session unless one is given, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.run(spark or build_session(), args) or 0
    except (FileNotFoundError, batch.RejectedDelivery) as refusal:
        log.error("%s", refusal)
        return 1


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the layers and the landing tables where they are absent."""
    Warehouse(spark, args.warehouse).create()


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Add existing Parquet data to a landing table without copying it."""
    Warehouse.existing(spark, args.warehouse)[args.table].adopt(args.path)


def _batch(spark: SparkSession, args: Namespace) -> int:
    """Replace both CSV landing tables by deliveries, then rebuild and test silver and gold."""
    warehouse = Warehouse(spark, args.warehouse)
    loads, run = batch.run_batch(
        warehouse, _build_deliveries(args), args.strict, _select_models(args)
    )
    return _report_run(run, loads)


def _merge(spark: SparkSession, args: Namespace) -> int:
    """Add deliveries to what has landed, then update and test silver and gold."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    loads = batch.add(warehouse, _build_deliveries(args))
    return _report_run(
        refresh(warehouse, _select_models(args), incremental=True), loads
    )


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Rebuild and test silver and gold. This is the job to schedule every five minutes."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return _report_run(
        refresh(warehouse, _select_models(args), incremental=args.incremental)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Land event messages as they arrive in a folder, and keep the event tables current."""
    source = _MESSAGE_FORMATS[args.format](spark, args.folder, args.max_files)
    start = _STREAM_JOBS[args.job]
    if args.once or args.interval:
        start = partial(start, interval=args.interval)
    start(Warehouse.existing(spark, args.warehouse), source).awaitTermination()


def _insert(spark: SparkSession, args: Namespace) -> int:
    """Append JSON lines that carry their own ingest stamps: all, or none if any is invalid."""
    routed = messages.route_messages(messages.read_json_lines(spark, args.path))
    try:
        added = events.insert_direct(Warehouse.existing(spark, args.warehouse), routed)
    except events.InvalidMessages as refusal:
        log.error("%s", refusal)
        _write_or_show(refusal.faults, args.faults)
        return 1
    print(f"Inserted lines: {added.count()}")
    return 0


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Append two marker events, to see data flow through the layers."""
    events.seed(Warehouse.existing(spark, args.warehouse))


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Land the quarantined messages whose only fault is the notation of their event time."""
    recovered = events.replay_dead_letters(Warehouse.existing(spark, args.warehouse))
    print(f"Recovered messages: {recovered.count()}")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute one month of a daily mart from silver."""
    mart, month = _DAILY_MARTS[args.mart], args.month
    mart.backfill_month(
        Warehouse.existing(spark, args.warehouse), month.year, month.month
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite small files into large sorted ones and fold corrections in. Schedule it daily."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    for name in args.table or schemas.TABLES:
        for month, before, after in compact(warehouse[name]):
            print(f"{name} {month or 'all'}: {before} -> {after} files")


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that no table has used for some days. Nothing is deleted."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    since = utc.now() - timedelta(args.days)
    for name in schemas.TABLES:
        for folder in warehouse[name].obsolete_folders(since):
            print(folder)


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the newest rows of every layer."""
    root = Warehouse.existing(spark, args.warehouse).root
    for name, look in QUERIES.items():
        if name.startswith("inspect_"):
            print(look.__doc__)
            look(spark, root).show(truncate=80)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the tables, which go by names such as gold.mart_sales_daily."""
    # Spark warns, with a stack trace, about every view whose path is a pattern.
    spark.sparkContext.setLogLevel("ERROR")
    # Making a view lists its table's files, so only those that may be meant are made.
    mentioned = [
        name for name in schemas.TABLES if name.split(".")[1] in args.statement.lower()
    ]
    register_views(
        Warehouse.existing(spark, args.warehouse), mentioned or schemas.TABLES
    )
    _write_or_show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named job or report on a folder of input tables, or a report on a warehouse."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _select_models(args: Namespace) -> Sequence[Model]:
    return with_best_effort_times(ALL_MODELS) if args.best_effort_times else ALL_MODELS


def _build_deliveries(args: Namespace) -> list[Delivery]:
    """Files count as delivered in the order given, so a later one wins over an earlier one."""
    now = utc.now()
    return [
        Delivery(dataset, path, now + timedelta(milliseconds=place))
        for dataset in batch.DATASETS
        for place, path in enumerate(getattr(args, dataset))
    ]


def _report_run(run: Run, loads: Sequence[Load] = ()) -> int:
    for load in loads:
        print(
            f"{load.delivery.file_name}: {load.verdict.status}, {load.verdict.records} records"
        )
    run.tables().show(truncate=False)
    return int(run.status != OK or not all(load.verdict.is_loadable for load in loads))


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(SHOWN_ROWS, truncate=80)


def year_and_month(text: str) -> datetime:
    """The argument type of a month such as 2025-05."""
    return datetime.strptime(text, "%Y-%m")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tierhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, on_warehouse: bool = True) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if on_warehouse:
            sub.add_argument(
                "warehouse", help="the warehouse's folder, on shared storage"
            )
        return sub

    for run in (_init, _seed, _replay, _inspect):
        command(run)

    sub = command(_adopt)
    sub.add_argument("table", choices=[table.name for table in schemas.LANDING_TABLES])
    sub.add_argument("path", help="a Parquet file or folder with the table's columns")

    reload, merge = command(_batch), command(_merge)
    reload.add_argument("--strict", action="store_true", help="load all files or none")
    for dataset in batch.DATASETS:
        reload.add_argument(f"--{dataset}", nargs="+", metavar="CSV", required=True)
        merge.add_argument(f"--{dataset}", nargs="+", metavar="CSV", default=[])

    sub = command(_refresh)
    sub.add_argument(
        "--incremental", action="store_true", help="merge only what is new"
    )
    any_notation = "read customer and order times in any common notation"
    for building in (reload, merge, sub):
        building.add_argument(
            "--best-effort-times", action="store_true", help=any_notation
        )

    sub = command(_stream)
    sub.add_argument("folder", help="where files of messages arrive")
    sub.add_argument("--format", choices=_MESSAGE_FORMATS, default="json")
    sub.add_argument(
        "--max-files", type=int, default=1000, help="the most that a batch takes in"
    )
    jobs = "land and refresh (default), only land, count the traffic, or match carts to purchases"
    sub.add_argument("--job", choices=_STREAM_JOBS, default="realtime", help=jobs)
    pace = sub.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", help="between batches; 5 minutes, or 30 seconds to land only"
    )
    pace.add_argument(
        "--once", action="store_true", help="take in what has arrived, then end"
    )

    sub = command(_insert)
    sub.add_argument("path", help="a file or folder with one event per line")
    sub.add_argument(
        "--faults", help="a new folder to write all invalid lines to, as Parquet"
    )

    sub = command(_backfill)
    sub.add_argument("mart", choices=_DAILY_MARTS)
    sub.add_argument("month", type=year_and_month, help="such as 2025-05")

    sub = command(_compact)
    sub.add_argument("--table", action="append", choices=schemas.TABLES, metavar="NAME")

    command(_obsolete).add_argument("--days", type=float, default=7)

    sql = command(_sql)
    sql.add_argument("statement")
    query = command(_query, on_warehouse=False)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "data_dir", help="the folder of input tables, or the warehouse's"
    )
    for sub in (sql, query):
        sub.add_argument(
            "--output", help="a new folder to write the whole result to, as Parquet"
        )
    return parser
