"""Build, maintain and query a sales mart from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.ingest.landing import STRICT_HEADER
from martwright.maintenance.archive import archive_sales
from martwright.maintenance.repair import repair_star
from martwright.maintenance.upkeep import MartMaintenance
from martwright.plans.build import IfExists
from martwright.plans.load import LOAD_TABLES, append_csv_files, load_sales_mart
from martwright.plans.star import Star
from martwright.quality import integrity
from martwright.quality.reconcile import ReconciliationError, control_totals_of_star
from martwright.quality.recording import CHECKS
from martwright.registry import get_all_jobs, render_jobs_markdown
from martwright.reports import revenue
from martwright.reports.export import REPORT_EXPORT, export_report
from martwright.schema import FEED_SCHEMA
from martwright.session import create_session
from martwright.sources.catalog import query_warehouse, register_tables
from martwright.sources.warehouse import (
    IncompleteTableError,
    TableExistsError,
    Warehouse,
)
from martwright.streaming import loads
from martwright.streaming.runner import StreamTarget, csv_stream, feed_stream
from martwright.streaming.star import start_star_load

# Each streaming load's source, how to start it, and how to read the table that it keeps.
_STREAMS = {
    "csv-ingest": (csv_stream, loads.start_csv_ingest, loads.read_streamed_source),
    "feed-dedup": (feed_stream, loads.start_feed_dedup, loads.read_changes),
    "star-load": (
        feed_stream,
        start_star_load,
        lambda mart: Star.from_warehouse(mart).report(),
    ),
    "line-status": (feed_stream, loads.start_line_status, loads.read_line_status),
    "hourly-revenue": (
        feed_stream,
        loads.start_hourly_revenue,
        loads.read_hourly_revenue,
    ),
    "load-monitor": (feed_stream, loads.start_load_monitor, loads.read_load_monitor),
}
_REPORTS = {
    "monthly-revenue": revenue.monthly_revenue_by_category,
    "daily-trend": revenue.daily_trend,
    "geography": revenue.geography_rollup,
    "demographics": revenue.demographic_cube,
    "discounts": revenue.discount_bands,
    "top-items": revenue.top_items_by_region,
    "item-pareto": revenue.item_pareto,
    "control-totals": control_totals_of_star,
    "broken-links": integrity.broken_links,
    "id-audit": integrity.audit_surrogate_ids,
    "order-dates": integrity.order_date_mismatches,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    try:
        args.command(args)
    except (TableExistsError, IncompleteTableError, ReconciliationError) as error:
        raise SystemExit(f"martwright: {error}") from error


def _load(args: argparse.Namespace) -> None:
    """Build and check a mart from a folder of sales CSV files."""
    warehouse = load_sales_mart(
        _get_session(args),
        args.input,
        args.target,
        args.run_date,
        if_exists=IfExists(args.if_exists),
        null_safe=args.null_safe,
        fmt=args.format,
        csv_options=_csv_options(args),
        database=args.managed_database,
    )
    _publish_tables(warehouse, args)
    checks = warehouse.read(CHECKS)
    _show(checks.orderBy("passed", "check_name", "group_value"), args)
    if args.strict_checks and not checks.filter("NOT passed").isEmpty():
        raise ReconciliationError(
            f"the mart is built, but see {warehouse.location(CHECKS)}"
        )


def _append(args: argparse.Namespace) -> None:
    """Add a folder of sales CSV files to all tables of a mart."""
    warehouse = _get_warehouse(args)
    options = _csv_options(args)
    load = append_csv_files(
        warehouse, args.input, args.run_date, options, args.null_safe
    )
    _publish_tables(warehouse, args)
    print(
        f"{load.line_count} lines with Sales_ID {load.first_sales_id} to {load.last_sales_id}"
    )


def _merge(args: argparse.Namespace) -> None:
    """Merge Parquet files of the change feed into all tables of a mart."""
    warehouse = _get_warehouse(args)
    feed = warehouse.spark.read.schema(FEED_SCHEMA).parquet(args.input)
    months = MartMaintenance(warehouse, args.run_date, args.null_safe).merge(feed)
    _publish_tables(warehouse, args)
    print(f"{len(months.all)} months rewritten")


def _archive(args: argparse.Namespace) -> None:
    """Move the sales before a day out of a star into an archive star."""
    live = _get_warehouse(args)
    archive_sales(live, Warehouse(live.spark, args.archive, args.format), args.before)


def _repair(args: argparse.Namespace) -> None:
    """Remove repeated facts and ids from a mart, and give orphaned facts a member."""
    warehouse = _get_warehouse(args)
    _show(repair_star(warehouse, Star.from_warehouse(warehouse), args.run_date), args)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming load over the files that arrive in a folder."""
    warehouse = _get_warehouse(args)
    source, start, _ = _STREAMS[args.load]
    target = StreamTarget(warehouse, args.interval, args.state_partitions)
    start(source(warehouse.spark, args.input), target).awaitTermination()


def _live(args: argparse.Namespace) -> None:
    """Show the table that a streaming load keeps, as of its last finished batch."""
    *_, read = _STREAMS[args.load]
    _write_or_show(read(_get_warehouse(args)), args)


def _report(args: argparse.Namespace) -> None:
    """Run a sales report or an integrity check on a mart."""
    _write_or_show(_REPORTS[args.name](Star.from_warehouse(_get_warehouse(args))), args)


def _export(args: argparse.Namespace) -> None:
    """Export a mart's sales as CSV files by month, in place of its last export."""
    warehouse = _get_warehouse(args)
    folder = warehouse.location(REPORT_EXPORT)
    _show(export_report(Star.from_warehouse(warehouse).report(), folder), args)
    print(f"exported to {folder}")


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement over the tables of a mart."""
    _write_or_show(query_warehouse(_get_warehouse(args), args.statement), args)


def _run(args: argparse.Namespace) -> None:
    """Run a job on a data folder."""
    job = get_all_jobs()[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"martwright: {args.job} stores no tables and takes no --target"
        )
    options = {"target": args.target} if args.target else {}
    _write_or_show(job(_get_session(args), args.data_dir, **options), args)


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs, or describe one."""
    if args.job:
        print(inspect.getdoc(get_all_jobs()[args.job]))
    elif args.markdown:
        print(render_jobs_markdown())
    else:
        for name, job in get_all_jobs().items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or create_session(args.master)


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.target, args.format)


def _publish_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if args.database:
        register_tables(
            warehouse, args.database, filter(warehouse.is_complete, LOAD_TABLES)
        )


def _csv_options(args: argparse.Namespace) -> dict[str, str]:
    return {"sep": args.separator, **(STRICT_HEADER if args.strict_header else {})}


def _show(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.rows, truncate=60)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows, args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--rows", type=int, default=40, help="rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable[[argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load = command(_load)
    _add_csv_options(load)
    _add_mart_options(load)
    _add_run_date_option(load)
    load.add_argument(
        "--if-exists", choices=[mode.value for mode in IfExists], default="refuse"
    )
    load.add_argument(
        "--strict-checks", action="store_true", help="exit with 1 if a check fails"
    )
    load.add_argument(
        "--managed-database", help="store managed tables of this catalog database"
    )
    _add_load_options(load)

    append = command(_append)
    _add_csv_options(append)
    _add_mart_options(append)
    _add_run_date_option(append)
    _add_load_options(append)

    merge = command(_merge)
    merge.add_argument("input", help="folder of the feed's Parquet files")
    _add_mart_options(merge)
    _add_run_date_option(merge)
    _add_load_options(merge)

    archive = command(_archive)
    _add_mart_options(archive)
    archive.add_argument("archive", help="folder for the archive's tables")
    archive.add_argument(
        "before", type=date.fromisoformat, help="the first day that stays"
    )

    repair = command(_repair)
    _add_mart_options(repair)
    _add_run_date_option(repair)

    stream = command(_stream)
    stream.add_argument("load", choices=_STREAMS)
    stream.add_argument("input", help="folder in which the files arrive")
    _add_mart_options(stream)
    stream.add_argument(
        "--interval", help="keep running, with batches every '1 minute', say"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="by default at least one per core"
    )

    live = command(_live)
    live.add_argument("load", choices=_STREAMS)
    _add_mart_options(live)
    _add_output_options(live)

    report = command(_report)
    report.add_argument("name", choices=_REPORTS)
    _add_mart_options(report)
    _add_output_options(report)

    _add_mart_options(command(_export))

    sql = command(_sql)
    _add_mart_options(sql)
    sql.add_argument("statement")
    _add_output_options(sql)

    run = command(_run)
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument("--target", help="folder for the tables that the job stores")
    _add_output_options(run)

    jobs = command(_jobs)
    jobs.add_argument("job", nargs="?", choices=get_all_jobs(), metavar="job")
    jobs.add_argument(
        "--markdown", action="store_true", help="describe all of them as a page"
    )
    return parser


def _add_csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("input", help="folder of sales CSV files")
    parser.add_argument(
        "--separator", default=",", help="what stands between two fields"
    )
    parser.add_argument(
        "--strict-header", action="store_true", help="fail on an unusual header"
    )


def _add_mart_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("target", help="folder of the mart's tables")
    parser.add_argument("--format", default="parquet", help="format of the tables")


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--null-safe", action="store_true", help="keep lines with null keys"
    )
    parser.add_argument(
        "--database", help="also publish the tables in this catalog database"
    )


def _add_run_date_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="by default today",
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result here as Parquet instead of printing it"
    )
