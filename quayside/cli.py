"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.jobs import (
    ages,
    avro,
    daily,
    delimited,
    incremental,
    large_files,
    text,
    xml,
)
from quayside.operators.compression import Compression
from quayside.session import build_session
from quayside.streaming import conversions, totals

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "count-chars": text.count_characters,
    "count-words": text.count_words,
    "scan-text": text.scan_text,
    "copy-text": text.copy_text,
    "csv-to-avro": delimited.csv_to_avro,
    "archives-to-avro": delimited.archives_to_avro,
    "clean-csv-to-avro": delimited.clean_files_to_avro,
    "count-records": xml.count_records,
    "scan-xml": xml.scan_xml,
    "xml-to-csv": xml.xml_to_csv,
    "xml-to-avro": xml.xml_to_avro,
    "count-large-chars": large_files.count_characters,
    "copy-large-text": large_files.copy_lines,
    "scan-large-xml": large_files.scan_xml,
    "convert-new-xml": incremental.convert_new_xml,
    "merge-counts": incremental.merge_record_counts,
    "xml-to-avro-by-day": daily.xml_to_avro_by_day,
    "rerun-day": daily.rerun_day,
    "compact-avro": avro.compact,
    "estimate-ages": ages.estimate_ages,
    "watch-lines": conversions.store_lines,
    "watch-csv-to-avro": conversions.csv_to_avro,
    "watch-xml-to-avro": conversions.xml_to_avro,
    "watch-xml-to-csv": conversions.xml_to_csv,
    "watch-count-records": totals.count_records,
    "watch-scan-xml": totals.scan_xml,
    "watch-total-exports": totals.total_exports,
}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_BOOLEAN_FLAG = {"action": "store_true"}

# Keyed by job parameter name, or by field name for the layout and polling dataclasses.
_OPTIONS = {
    "schema": {"help": "fields and their types, such as 'name STRING, age INT'"},
    "separator": {"help": "text between the fields of a line"},
    "quoted": _BOOLEAN_FLAG
    | {"help": "let a field in double quotes hold the separator"},
    "root_tag": {"help": "tag that the root element must have"},
    "record_tag": {"help": "tag of the records"},
    "key": {"help": "field to count by"},
    "record_name": {"help": "name of the record in the Avro schema"},
    "compression": {
        "choices": get_args(Compression),
        "help": "'auto' goes by the file's suffix",
    },
    "split": _BOOLEAN_FLAG
    | {"help": "check each record instead of each file, to save what is whole"},
    "strict": _BOOLEAN_FLAG | {"help": "fail on the first reject and publish nothing"},
    "one_pass": _BOOLEAN_FLAG
    | {"help": "quarantine while converting instead of reading twice"},
    "day": {"type": date.fromisoformat, "help": "UTC date, as YYYY-MM-DD"},
    "train_before": {
        "type": _parse_timestamp,
        "help": "ISO time, in UTC unless it has an offset",
    },
    "target_bytes": {"type": int, "help": "size that output files approach"},
    "rewrite_every": {
        "type": int,
        "help": "batches between two full rewrites of the table",
    },
    "interval": {"type": float, "help": "seconds between two polls"},
    "idle_limit": {
        "type": float,
        "help": "seconds without a new file after which the job ends",
    },
    "once": _BOOLEAN_FLAG | {"help": "take the files that are there, then end"},
    "max_batch_bytes": {
        "type": int,
        "help": "size of the batches in which a backlog is taken",
    },
    "skip_hidden": _BOOLEAN_FLAG
    | {"help": "leave names that start with '_' or '.' alone, as uploads"},
}


def _get_keyword_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if is_dataclass(default):
        for field in fields(default):
            if field.name in _OPTIONS:
                _add_option(parser, field.name, getattr(default, field.name))
        return
    option = _OPTIONS[name] | {"default": argparse.SUPPRESS}
    if default is inspect.Parameter.empty:
        option["required"] = True
    elif default and isinstance(default, str | int | float):
        option["help"] += f" (default: {default})"
    parser.add_argument("--" + name.replace("_", "-"), **option)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quayside", description="Ingest and convert files with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="input, as a path or URI; quote any wildcards"
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument("output", help="output, as a path or URI")
        for parameter, default in _get_keyword_defaults(job).items():
            _add_option(subparser, parameter, default)
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the selected job. If it has no output path, print its totals as one line of JSON."""
    cli_args = dict(vars(arguments))
    job = COMMANDS[arguments.command]
    if "schema" in cli_args:
        cli_args["schema"] = StructType.fromDDL(cli_args["schema"])
    options = {}
    for name, default in _get_keyword_defaults(job).items():
        if is_dataclass(default):
            overrides = {
                f.name: cli_args[f.name] for f in fields(default) if f.name in cli_args
            }
            options[name] = replace(default, **overrides)
        elif name in cli_args:
            options[name] = cli_args[name]
    if "output" in cli_args:
        job(spark, cli_args["source"], cli_args["output"], **options)
    else:
        print(job(spark, cli_args["source"], **options).toJSON().first())


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    try:
        run(build_session(args.master), args)
    except (FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"quayside: {error}") from error
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise SystemExit(
            f"quayside: {error.getMessageParameters()['errorMessage']}"
        ) from error
