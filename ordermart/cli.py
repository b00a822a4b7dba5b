"""Build, update, check and query a retail sales warehouse."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.registry import JOBS
from ordermart.operators import integrity
from ordermart.operators.calendar import REPORTING_PERIOD, Period
from ordermart.plans import incremental, stages
from ordermart.plans.refresh import refresh
from ordermart.plans.warehouse import Warehouse
from ordermart.reports import comparison, dashboard, standard, suite
from ordermart.reports.views import WarehouseSalesViews
from ordermart.session import build_session
from ordermart.sources import csv_files
from ordermart.sources.database import DEFAULT_SLICES, Connection, database_source
from ordermart.sources.operational import Source, create_parquet_source, read_input
from ordermart.sources.tables import IncompleteTableError

# Read database credentials from the environment, where other users cannot see them.
USER_ENV_VAR = "ORDERMART_DB_USER"
PASSWORD_ENV_VAR = "ORDERMART_DB_PASSWORD"

Command = Callable[[SparkSession, Namespace], int | None]
OptionGroup = Callable[[ArgumentParser], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if needed."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        listing = "\n".join(
            f"{name:28} {_docstring_summary(job)}" for name, job in JOBS.items()
        )
        print(inspect.getdoc(JOBS[options.job]) if options.job else listing)
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        return options.command(spark or build_session(), options) or 0
    except IncompleteTableError as error:
        raise SystemExit(
            f"{error} Run or resume the command that writes it."
        ) from error


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a job on an input folder, or on a database if the job supports JDBC."""
    job = JOBS[options.job]
    job_kwargs = {
        name: getattr(options, name) for name in ("root", "database", "cutoff")
    }
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    parameters = inspect.signature(job).parameters
    if unsupported := job_kwargs.keys() - parameters:
        raise SystemExit(f"{options.job} takes no --{min(unsupported)}.")
    source = options.input
    if source.startswith("jdbc:"):
        if parameters.keys().isdisjoint({"origin", "connection"}):
            raise SystemExit(f"{options.job} reads a folder, not a database.")
        source = _connection_from_env(source)
    _write_or_show(job(spark, source, **job_kwargs), options)


def _validate(spark: SparkSession, options: Namespace) -> None:
    """List malformed lines in a folder's CSV exports that would lose values on load."""
    lines = csv_files.read_numbered_lines(spark, options.folder, options.files)
    _write_or_show(csv_files.find_malformed_lines(lines), options)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild and register the whole warehouse, and report its control totals."""
    warehouse = Warehouse(spark, options.root)
    period = Period.of_years(*options.years) if options.years else REPORTING_PERIOD
    refresh(
        warehouse, _resolve_source(spark, options), period=period, resume=options.resume
    )
    warehouse.register(options.database)
    _write_or_show(warehouse.control_totals(), options)


def _update(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the warehouse, preserving its keys, and report its control totals."""
    warehouse = Warehouse(spark, options.root)
    change_feed = (
        read_input(spark, options.feed, "raw_order_updates") if options.feed else None
    )
    incremental.update(warehouse, _resolve_source(spark, options), change_feed)
    warehouse.register(options.database)
    _write_or_show(warehouse.control_totals(), options)


def _stage(spark: SparkSession, options: Namespace) -> None:
    """Run one stage on the stored output of upstream stages, without reading the source."""
    warehouse = Warehouse(spark, options.root)
    _write_or_show(stages.run_stage(warehouse, options.name, options.database), options)


def _diff(spark: SparkSession, options: Namespace) -> None:
    """List the orders whose sales differ between two stored warehouses."""
    old = Warehouse(spark, options.root)
    new = Warehouse(spark, options.new_root)
    _write_or_show(comparison.find_changed_orders(old, new), options)


def _check(spark: SparkSession, options: Namespace) -> int:
    """Check star schema keys, referential integrity and validity ranges; exit with 1 on failure."""
    checks = Warehouse(spark, options.root).check().collect()
    has_errors = False
    for name, checked, failed in sorted(checks):
        is_advisory = name in integrity.ADVISORY_CHECKS
        print(
            f"{name:22} {failed} of {checked} failed{' (advisory)' if is_advisory else ''}"
        )
        has_errors |= failed > 0 and not is_advisory
    return int(has_errors)


def _reports(spark: SparkSession, options: Namespace) -> None:
    """Build the eight standard reports from the stored star schema."""
    warehouse = Warehouse(spark, options.root)
    catalog = warehouse.register(options.database)
    _write_or_show(
        suite.build_report_suite(catalog, warehouse.clean_tables().purchases), options
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Build one standard report from the stored star schema."""
    sales = WarehouseSalesViews(Warehouse(spark, options.root))
    _write_or_show(standard.build_report(sales, options.name), options)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Compute all dashboard metrics from the stored star schema, with optional filters."""
    sales = WarehouseSalesViews(Warehouse(spark, options.root))
    filters = dashboard.DashboardFilter(
        options.year, options.month, options.segment, options.state
    )
    if filters == dashboard.DashboardFilter():
        _write_or_show(dashboard.dashboard(sales), options)
    else:
        _write_or_show(
            dashboard.sliced_dashboard(sales, {"chosen": filters}).drop("slice_name"),
            options,
        )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Query the four star schema tables with Spark SQL, using unqualified table names."""
    _write_or_show(
        Warehouse(spark, options.root).register(options.database).sql(options.text),
        options,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *option_groups: OptionGroup
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    jobs_parser = subparsers.add_parser("jobs", help="List the jobs, or describe one.")
    jobs_parser.add_argument("job", choices=JOBS, metavar="job", nargs="?")
    jobs_parser.set_defaults(command=None)

    run_parser = add_command("run", _run, _add_database_arg, _add_output_args)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("input", help="a folder or a JDBC URL")
    run_parser.add_argument(
        "--root", help="where to keep the job's tables (default: a scratch folder)"
    )
    run_parser.add_argument("--cutoff", type=date.fromisoformat, metavar="DATE")

    add_command(
        "validate", _validate, _add_file_pattern_arg, _add_output_args
    ).add_argument("folder")

    refresh_parser = add_command(
        "refresh",
        _refresh,
        _add_root_arg,
        _add_source_args,
        _add_database_arg,
        _add_output_args,
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="keep the finished stages"
    )
    refresh_parser.add_argument(
        "--years", type=int, nargs=2, metavar=("FIRST", "LAST"), help="calendar"
    )

    update_parser = add_command(
        "update",
        _update,
        _add_root_arg,
        _add_source_args,
        _add_database_arg,
        _add_output_args,
    )
    update_parser.add_argument(
        "--feed", metavar="FOLDER", help="a folder with raw_order_updates.parquet"
    )

    stage_parser = add_command(
        "stage", _stage, _add_root_arg, _add_database_arg, _add_output_args
    )
    stage_parser.add_argument("name", choices=stages.STAGE_NAMES)

    add_command("check", _check, _add_root_arg)
    add_command("diff", _diff, _add_root_arg, _add_output_args).add_argument(
        "new_root", help="the newer warehouse"
    )
    report_parser = add_command("report", _report, _add_root_arg, _add_output_args)
    report_parser.add_argument("name", choices=standard.REPORT_NAMES)
    add_command("reports", _reports, _add_root_arg, _add_database_arg, _add_output_args)
    add_command(
        "sql", _sql, _add_root_arg, _add_database_arg, _add_output_args
    ).add_argument("text")

    dashboard_parser = add_command(
        "dashboard", _dashboard, _add_root_arg, _add_output_args
    )
    for name, arg_type in {
        "year": int,
        "month": int,
        "segment": str,
        "state": str,
    }.items():
        dashboard_parser.add_argument(f"--{name}", type=arg_type, nargs="+")
    return parser


def _add_root_arg(command: ArgumentParser) -> None:
    command.add_argument("root", help="the warehouse's folder")


def _add_database_arg(command: ArgumentParser) -> None:
    command.add_argument(
        "--database", help="the catalog database (default: one per root)"
    )


def _add_source_args(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--parquet", metavar="FOLDER", help="a folder of raw_*.parquet tables"
    )
    source_group.add_argument("--csv", metavar="FOLDER", help="a folder of CSV exports")
    source_group.add_argument(
        "--jdbc", metavar="URL", help="a database with raw_* tables"
    )
    command.add_argument(
        "--slices", type=int, default=DEFAULT_SLICES, help="connections per table"
    )
    _add_file_pattern_arg(command)


def _add_file_pattern_arg(command: ArgumentParser) -> None:
    help_text = "the CSV files of a table, as a glob (default: %(default)s)"
    command.add_argument("--files", default=csv_files.DEFAULT_PATTERN, help=help_text)


def _add_output_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", metavar="FOLDER", help="a new Parquet folder for the result"
    )
    command.add_argument(
        "--rows", type=int, default=200, help="rows to print without --output"
    )


def _resolve_source(spark: SparkSession, options: Namespace) -> Source:
    if options.jdbc:
        return database_source(
            spark, _connection_from_env(options.jdbc), slices=options.slices
        )
    if options.csv:
        return csv_files.create_csv_source(spark, options.csv, options.files)
    return create_parquet_source(spark, options.parquet)


def _connection_from_env(url: str) -> Connection:
    return Connection(
        url, os.environ.get(USER_ENV_VAR), os.environ.get(PASSWORD_ENV_VAR)
    )


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
