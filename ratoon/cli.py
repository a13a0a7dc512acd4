"""The command line. Every command exits with an error if its job fails, so a scheduler can retry it."""

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from ratoon.feeds.capture import capture_raw_responses, capture_xml
from ratoon.lake.export import export_records, query_lake
from ratoon.lake.retention import apply_retention
from ratoon.lake.snapshots import Lake, SnapshotTable
from ratoon.plans.backfill import backfill_payroll
from ratoon.plans.landing import land_manifest
from ratoon.plans.reports import REPORTS, configure_report
from ratoon.session import build_session
from ratoon.sources.http import HttpClient, from_recording, over_network
from ratoon.sources.tables import ParquetFolder
from ratoon.storage import StoragePath

Arguments = argparse.Namespace

JOB_PACKAGES = ("farm", "payroll", "lake", "feeds", "streaming", "models")


def land(spark: SparkSession, given: Arguments) -> dict:
    """Land the items of a manifest. Its variables come from the environment."""
    landing = land_manifest(spark, given.manifest, given.clock, given.date, os.environ)
    return {
        "extract_date": landing.extract_date,
        "next_label": landing.next_label,
        "rows": landing.row_counts,
    }


def backfill(spark: SparkSession, given: Arguments) -> dict:
    """Land the payroll of a range of past months."""
    return {
        "rows": backfill_payroll(
            ParquetFolder(spark, given.data),
            _table(spark, given),
            given.first,
            given.last,
        )
    }


def report(spark: SparkSession, given: Arguments) -> dict:
    """Write one report, with options of your own, as Parquet into a new folder."""
    build = configure_report(given.name, given.options, given.clock.date())
    build(ParquetFolder(spark, given.data)).write.parquet(given.output)
    return {"output": given.output}


def job(spark: SparkSession, given: Arguments) -> dict:
    """Run a ready-made job. One that keeps tables does so in the output folder; any other writes its result there."""
    run = _discover_jobs()[given.name]
    takes = inspect.signature(run).parameters
    offered = {"as_of": given.clock.date(), "output": given.output}
    result = run(
        spark,
        given.data,
        **{name: value for name, value in offered.items() if name in takes},
    )
    if "output" not in takes:
        result.write.parquet(given.output)
    return {"output": given.output}


def capture(spark: SparkSession, given: Arguments) -> dict:
    """Send a Parquet table of HTTP requests and store the responses."""
    requests = spark.read.parquet(given.requests)
    client = HttpClient(
        from_recording if given.recorded else over_network,
        given.timeout,
        given.requests_per_task,
    )
    if not given.xml:
        return {"stored": capture_raw_responses(requests, given.output, client).count()}
    clean, quarantine = capture_xml(requests, given.output, client)
    return {"stored": clean.count(), "quarantined": quarantine.count()}


def export(spark: SparkSession, given: Arguments) -> dict:
    """Run a SQL file over the landed tables and write the result as JSON records of strings."""
    for table in Lake(spark, given.lake, given.database).stored_tables():
        table.register()
    sql = StoragePath(spark, given.sql_file).read_text()
    export_records(
        query_lake(spark, given.database, sql, given.parameters, given.fields),
        given.output,
    )
    return {"output": given.output}


def recover(spark: SparkSession, given: Arguments) -> dict:
    """Register every table and date that lies in the lake."""
    tables = Lake(spark, given.lake, given.database).stored_tables()
    for table in tables:
        table.recover()
    return {table.name: table.dates() for table in tables}


def retain(spark: SparkSession, given: Arguments) -> dict:
    """Withdraw a table's expired snapshots and compact the others."""
    return apply_retention(_table(spark, given), given.newest)._asdict()


def main(arguments: Sequence[str] | None = None) -> None:
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ratoon").setLevel(logging.INFO)
    print(
        json.dumps(
            given.run(build_session(f"ratoon {given.run.__name__}"), given), default=str
        )
    )


def _table(spark: SparkSession, given: Arguments) -> SnapshotTable:
    return Lake(spark, given.lake, given.database).table(*given.table)


def _discover_jobs() -> dict[str, Callable]:
    modules = (
        importlib.import_module(f"ratoon.{package}.queries") for package in JOB_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratoon", description="Land farm and payroll data and report on it."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *shared: argparse.ArgumentParser) -> Callable:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added.add_argument

    clock, lake, table, data, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    clock.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC time; default now",
    )
    lake.add_argument("--lake", required=True, help="the lake's root folder")
    lake.add_argument("--database", required=True, help="its database in the catalog")
    table.add_argument(
        "--table", nargs=3, required=True, metavar=("SYSTEM", "GROUP", "NAME")
    )
    data.add_argument("--data", required=True, help="a folder of Parquet source tables")
    output.add_argument("--output", required=True, help="the folder to write")

    option = command(land, clock)
    option("manifest")
    option(
        "--date",
        type=date.fromisoformat,
        help="the label to land under; default the saved one",
    )

    option = command(backfill, data, lake, table)
    option("first", help="the first period, yyyy-MM")
    option("last", help="the last period, yyyy-MM")

    option = command(report, data, output, clock)
    option(
        "name", choices=sorted(REPORTS), metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    option(
        "--options",
        type=json.loads,
        default={},
        help="the report's arguments as a JSON object",
    )

    option = command(job, data, output, clock)
    jobs = list(_discover_jobs())
    option("name", choices=jobs, metavar="NAME", help=", ".join(jobs))

    option = command(capture, output)
    option("requests")
    option("--xml", action="store_true", help="convert XML bodies to JSON")
    option(
        "--recorded", action="store_true", help="replay the answers logged in the table"
    )
    option(
        "--timeout", type=float, default=HttpClient.timeout, help="seconds per request"
    )
    option(
        "--requests-per-task",
        type=int,
        default=HttpClient.requests_per_task,
        help="what a lost task sends again",
    )

    option = command(export, lake, output)
    option("sql_file")
    option(
        "--parameters",
        type=json.loads,
        help="values of the :name markers as a JSON object",
    )
    option(
        "--fields",
        type=json.loads,
        help='typed columns per table, such as {"farm_layer": "id bigint"}',
    )

    command(recover, lake)

    option = command(retain, lake, table)
    option(
        "--newest",
        type=int,
        default=3,
        help="how many dates to keep beside each month's last",
    )
    return parser
