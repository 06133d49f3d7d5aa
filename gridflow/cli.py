"""Command-line interface. Each command maps to a job function whose parameters define the command's options."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridflow.catalog import all_queries
from gridflow.plans.deliveries import jobs as deliveries
from gridflow.plans.estimates.jobs import store_daily_summaries
from gridflow.plans.exports import jobs as exports
from gridflow.plans.flow.jobs import store_town_daily_flow
from gridflow.plans.loading import jobs as loading
from gridflow.plans.spatial.jobs import export_map_layers
from gridflow.session import build_session, scratch_scope
from gridflow.sources.csv_files import MONTH_NAMES
from gridflow.sources.inputs import REQUIRED_COLUMNS, CsvOptions
from gridflow.sources.merged_table import GRAINS
from gridflow.sources.sinks import COMPRESSIONS, write_csv, write_json, write_table
from gridflow.sources.tables import SCHEMAS
from gridflow.streaming.jobs import LIVE_TABLES, run_stream

WRITERS = {"parquet": write_table, "csv": write_csv, "json": write_json}


def audit_headers(
    spark: SparkSession,
    files: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    output: str | None = None,
) -> bool:
    """Validate each file's header. Exit with status 1 unless all pass; write the full CSV report to `output` if set."""
    report_df, passed = deliveries.audit_files(spark, files, required)
    if output:
        write_csv(report_df, output)
    if not passed:
        report_df.filter(F.col("status") != "ok").show(100, truncate=False)
    return passed


def report(
    spark: SparkSession,
    name: str,
    tables: str,
    output: str | None = None,
    form: str = "parquet",
) -> None:
    """Run a query by name (see `list`). Write the result to `output` if set, otherwise show the first rows."""
    result_df = all_queries()[name](spark, tables)
    if output:
        WRITERS[form](result_df, output)
    else:
        result_df.show()


COMMANDS: dict[str, Callable] = {
    "daytime-flow": exports.export_daytime_flow,
    "all-hours-flow": exports.export_all_hours_flow,
    "enriched-readings": exports.export_enriched_readings,
    "hourly-snapshot": exports.export_hourly_snapshot,
    "calendar": exports.export_calendar,
    "audit-headers": audit_headers,
    "csv-to-json": deliveries.convert_csv_to_json,
    "load-deliveries": deliveries.load_deliveries,
    "export-deliveries": deliveries.export_deliveries,
    "file-snapshots": deliveries.update_file_snapshots,
    "import": loading.import_table,
    "import-dimensions": loading.import_dimension_files,
    "study-table": loading.clean_study_table,
    "validate": loading.validate_readings,
    "upsert": loading.upsert_readings,
    "town-daily-flow": store_town_daily_flow,
    "map-layers": export_map_layers,
    "daily-summaries": store_daily_summaries,
    "stream": run_stream,
    "report": report,
}

OPTIONS = {
    "readings": {
        "help": "CSV files of readings (a folder or a pattern), or a .parquet table"
    },
    "grid": {"help": "the grid, as CSV or a .parquet table"},
    "weather": {"help": "the daily weather, as CSV or a .parquet table"},
    "holidays": {"help": "the holiday lists, as CSV or a .parquet table"},
    "cells": {
        "help": "the study cells: ids separated by commas, or the path of a table of them",
        "type": lambda text: (
            [int(cell) for cell in text.split(",")]
            if re.fullmatch(r"[\d, -]+", text)
            else text
        ),
    },
    "files": {"help": "a folder or a pattern of files"},
    "tables": {"help": "the folder of Parquet tables"},
    "output": {"help": "the folder to write to"},
    "months": {
        "help": "the months of the season, in order",
        "nargs": "+",
        "choices": MONTH_NAMES,
        "metavar": "MONTH",
    },
    "start_year": {"help": "the year in which the season starts", "type": int},
    "start": {"help": "the first date", "type": dt.date.fromisoformat},
    "end": {"help": "the last date", "type": dt.date.fromisoformat},
    "required": {"help": "the required columns, in order", "nargs": "+"},
    "multiline": {
        "help": "whether quoted fields hold line breaks; found out in an extra pass if not given",
        "action": argparse.BooleanOptionalAction,
    },
    "time_pattern": {
        "help": "how times are spelled, if not the ISO way, such as 'dd/MM/yyyy HH:mm'"
    },
    "weather_pattern": {
        "help": "how the weather's dates are spelled, if not the ISO way, such as 'dd/MM/yyyy'"
    },
    "date_spelling": {
        "help": "how the weather's dates are spelled, such as DDMMYYYY or YYYY-MM-DD"
    },
    "split_above": {
        "help": "the size in bytes above which a file is split between tasks",
        "type": int,
    },
    "source_files": {"help": "the names of the monthly files to merge", "nargs": "+"},
    "grain": {
        "help": "the period that one partition of the output covers",
        "choices": GRAINS,
    },
    "waves": {"help": "in how many separately recorded parts to work", "type": int},
    "every": {
        "help": "keep running, and look for input at this interval, such as '1 minute'"
    },
    "files_per_batch": {"help": "the most input files in one micro-batch", "type": int},
    "form": {"help": "the format of the output", "choices": list(WRITERS)},
    "compression": {
        "help": "how to compress the part files; use gzip for large exports",
        "choices": COMPRESSIONS,
    },
}


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_cli_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    """Yield the job's CLI parameters, skipping `spark` and expanding `style` into the `CsvOptions` fields."""
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "style":
            yield from _get_cli_parameters(CsvOptions)
        elif name != "spark":
            yield parameter


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in `COMMANDS`, plus `list`."""
    name_choices = {"import": SCHEMAS, "stream": LIVE_TABLES, "report": all_queries()}
    parser = argparse.ArgumentParser(
        prog="gridflow", description="Visitor-flow analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries that `report` can run.")
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=_summary(job), description=inspect.getdoc(job)
        )
        for parameter in _get_cli_parameters(job):
            if parameter.name == "name":
                subparser.add_argument("name", choices=list(name_choices[command]))
                continue
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {_summary(query)}")
        return 0
    if style := {
        field.name: options.pop(field.name)
        for field in _get_cli_parameters(CsvOptions)
        if field.name in options
    }:
        options["style"] = CsvOptions(**style)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gridflow").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"gridflow {command}")
    with scratch_scope():
        return 1 if COMMANDS[command](spark, **options) is False else 0
