"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from textwrap import shorten
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from wardsignal.config import Study
from wardsignal.models.families import BoostedTrees
from wardsignal.plans import (
    backtest,
    calls,
    cohort,
    end_to_end,
    feature_tables,
    features,
    live,
    medications,
    model_selection,
    monitoring,
    movements,
    preparation,
    risk_model,
    scoring,
    source_data,
    stays,
    tuning,
    vitals,
)
from wardsignal.session import build_session
from wardsignal.sources.catalog import overwrite_table
from wardsignal.sources.csv_files import write_csv
from wardsignal.sources.sinks import store_parquet

Job = Callable[..., DataFrame]

JOB_MODULES = (
    *(source_data, cohort, stays, calls, vitals, medications, movements),
    *(features, feature_tables, preparation),
    *(
        risk_model,
        model_selection,
        tuning,
        scoring,
        backtest,
        monitoring,
        end_to_end,
        live,
    ),
)

# Option parsers, keyed by the job parameter's type annotation. Other types are parsed as JSON.
_OPTION_PARSERS: dict[str, Callable[[str], Any]] = {
    "str": str,
    "int": int,
    "float": float,
    "Study": lambda path: Study.from_dict(
        json.loads(Path(path).read_text(encoding="utf-8"))
    ),
    "BoostedTrees": lambda text: BoostedTrees(**json.loads(text)),
}
_METAVARS = {
    "str": "TEXT",
    "int": "N",
    "float": "X",
    "bool": "true|false",
    "Study": "FILE",
}

# Help text for options shared by many jobs. The others are explained in their job's description.
_HELP = {
    "output": "the folder for what the job stores",
    "model": "the folder of the saved model",
    "scores": "the folder of stored window scores",
    "study": "a JSON file with the study settings to override",
    "stay_ids": 'only these stays, such as ["1001", "1002"]',
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find the public functions that take a session and a source and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and _is_job(inspect.signature(function))
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="a folder of <table>.parquet, or database:<name>"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common.add_argument("--shared-folder", help="sets spark.checkpoint.dir")
    common.add_argument(
        "--to-parquet", metavar="PATH", help="store the result as Parquet"
    )
    common.add_argument("--to-csv", metavar="PATH", help="store the result as CSV")
    common.add_argument(
        "--to-table", metavar="NAME", help="store the result as a catalog table"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="wardsignal", description="Early-warning analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=doc
        )
        for option in _get_job_options(job):
            type_name = option.annotation.removesuffix(" | None")
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_OPTION_PARSERS.get(type_name, json.loads),
                metavar=_METAVARS.get(type_name, "JSON"),
                required=option.default is option.empty,
                default=argparse.SUPPRESS,
                help=_HELP.get(option.name) or _describe_default(option.default),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardsignal").setLevel(logging.INFO)
    spark_conf = (
        {"spark.checkpoint.dir": args.shared_folder} if args.shared_folder else {}
    )
    spark = build_session(args.master, spark_conf)

    job = discover_jobs(modules)[args.job]
    options = {
        o.name: getattr(args, o.name) for o in _get_job_options(job) if o.name in args
    }
    try:
        _output_result(job(spark, args.source, **options), args)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"wardsignal {args.job}: {error}") from error


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.to_parquet:
        result = store_parquet(result, args.to_parquet)
    if args.to_csv:
        write_csv(result, args.to_csv)
    if args.to_table:
        overwrite_table(result, args.to_table)
        result = result.sparkSession.table(args.to_table)
    if args.show > 0:
        result.show(args.show)


def _describe_default(value: object) -> str | None:
    is_simple_type = isinstance(value, str | int | float | tuple)
    return f"default: {shorten(json.dumps(value), 70)}" if is_simple_type else None


def _is_job(signature: inspect.Signature) -> bool:
    positional = [
        p.name for p in signature.parameters.values() if p.kind is not p.KEYWORD_ONLY
    ]
    return (
        positional == ["spark", "source"] and signature.return_annotation == "DataFrame"
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]
