"""CLI for running a job or named query, configured by file, environment variables and flags."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from reprobe.commands import COMMANDS, DATED_COMMANDS, REQUIRES_DEVICE_IDS, export_query
from reprobe.config import ENV_PREFIX, FIELD_NAMES, JobConfig, load_config
from reprobe.plans.catalog import QUERIES
from reprobe.session import job_session
from reprobe.settings import SettingsError
from reprobe.sources import files
from reprobe.sources.tables import (
    RUN_SCHEMA,
    SCHEMAS,
    SchemaError,
    validate_schema,
    table_path,
)
from reprobe.sources.workspace import scratch_space

# Exit code for invalid settings or input. Matches the code argparse uses for invalid flags.
EXIT_USAGE_ERROR = 2


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--config", help="TOML or YAML file with the settings")
    for name in FIELD_NAMES:
        common_parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=argparse.SUPPRESS,
            metavar="VALUE",
            help=f"overrides {ENV_PREFIX}{name.upper()} and the file",
        )

    parser = argparse.ArgumentParser(
        prog="reprobe", description="Analyse repeated inspections."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparsers.add_parser(
            name, parents=[common_parser], help=_docstring_summary(command)
        )
    for name, command in DATED_COMMANDS.items():
        dated_parser = subparsers.add_parser(
            name, parents=[common_parser], help=_docstring_summary(command)
        )
        dated_parser.add_argument("day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help=_docstring_summary(export_query)
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    subparsers.add_parser("list", help="Name all queries.")
    return parser


def _validate_input_schemas(
    spark: SparkSession, input_dir: str, task_name: str
) -> None:
    """Validate the schemas of the inspection log and any other input tables that are present."""
    for name, schema in SCHEMAS.items():
        path = table_path(input_dir, name)
        if name == "inspections":
            validate_schema(
                spark, path, schema if task_name in REQUIRES_DEVICE_IDS else RUN_SCHEMA
            )
        elif files.children(spark, path):
            validate_schema(spark, path, schema)


def _run_command(
    spark: SparkSession, args: argparse.Namespace, config: JobConfig
) -> None:
    _validate_input_schemas(spark, config.input, getattr(args, "name", args.command))
    if args.command == "query":
        export_query(spark, config, args.name, args.format)
    elif args.command in DATED_COMMANDS:
        DATED_COMMANDS[args.command](spark, config, args.day)
    else:
        COMMANDS[args.command](spark, config)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Settings are validated before Spark starts."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:30}{_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    overrides = {
        name: value for name, value in vars(args).items() if name in FIELD_NAMES
    }
    try:
        config = load_config(args.config, os.environ, overrides)
        with job_session(config.spark) as spark, scratch_space(spark):
            _run_command(spark, args, config)
    except (SettingsError, SchemaError) as error:
        print(f"reprobe: {error}", file=sys.stderr)
        return EXIT_USAGE_ERROR
    return 0
