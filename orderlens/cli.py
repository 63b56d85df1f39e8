"""Order analytics on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlens import catalog
from orderlens.jobs import dataset, run_all
from orderlens.schema import InputError
from orderlens.session import build_session
from orderlens.settings import Settings
from orderlens.sources.export_lines import ingest_exports
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import FACT, read_fact
from orderlens.sources.tables import EXPORT_LINES

_SHOWN_ROWS = 30


def _run_everything(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    return run_all.run_all_jobs(spark, args.input, args.output, settings, args.format)


def _build(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    shop = run_all.load_shop(spark, args.input, args.format, settings)
    out = OutputFolder.at(spark, args.output)
    fact = dataset.run(shop, out, settings.preparation, args.output_format)
    if args.output_format == "csv":
        out.write(FACT, fact, "csv")
    return fact


def _land(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    lines = ingest_exports(spark, args.input, settings.csv.quoted_line_breaks)
    return OutputFolder.at(spark, args.output).store(EXPORT_LINES.name, lines)


def _analyse(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    fact = read_fact(spark, args.fact)
    out = OutputFolder.at(spark, args.output)
    return run_all.ANALYSES[args.analysis](fact, out, getattr(settings, args.analysis))


def _run_one(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    entry_point = catalog.entry_points()[args.name]
    parameters = inspect.signature(entry_point).parameters
    kwargs = {}
    if args.settings and "settings" in parameters:
        sections = {
            type(section): section for section in [settings, *vars(settings).values()]
        }
        kwargs["settings"] = sections[type(parameters["settings"].default)]
    if "output_dir" in parameters:
        return entry_point(spark, args.input, output_dir=args.output, **kwargs)
    report = entry_point(spark, args.input, **kwargs)
    return (
        OutputFolder.at(spark, args.output).store(args.name, report)
        if args.output
        else report
    )


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", help="folder for the results")
    common.add_argument(
        "--settings", type=Path, help="TOML file that overrides default settings"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit gives one")
    shop = argparse.ArgumentParser(add_help=False)
    shop.add_argument("--input", required=True, help="folder with the shop tables")
    formats = argparse.ArgumentParser(add_help=False)
    format_kwargs = {"choices": ["parquet", "csv"], "default": "parquet"}
    formats.add_argument("--format", help="of the input tables", **format_kwargs)

    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__)
    add_cmd = parser.add_subparsers(dest="command", required=True).add_parser
    add_cmd("list", help="name all reports, jobs and streams")
    all_cmd = add_cmd(
        "all", parents=[common, shop, formats], help="build and run all analyses"
    )
    all_cmd.set_defaults(action=_run_everything)
    build_cmd = add_cmd(
        "build", parents=[common, shop, formats], help="build the fact table"
    )
    build_cmd.add_argument(
        "--output-format", help="of the processed tables and the fact", **format_kwargs
    )
    build_cmd.set_defaults(action=_build)
    land_cmd = add_cmd(
        "land", parents=[common], help="collect many shops' CSV files as export lines"
    )
    land_cmd.add_argument(
        "--input", required=True, help="folder with a subfolder for each shop"
    )
    land_cmd.set_defaults(action=_land)
    analyse_cmd = add_cmd(
        "analyse", parents=[common], help="run one analysis on a stored fact table"
    )
    analyse_cmd.add_argument("analysis", choices=list(run_all.ANALYSES))
    analyse_cmd.add_argument(
        "--fact", required=True, help="the fact table, as Parquet or CSV"
    )
    analyse_cmd.set_defaults(action=_analyse)
    run_cmd = add_cmd(
        "run", parents=[common, shop], help="run one report, job or stream by name"
    )
    run_cmd.add_argument("name", choices=list(catalog.entry_points()), metavar="NAME")
    run_cmd.set_defaults(action=_run_one)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, entry_point in catalog.entry_points().items():
            print(f"{name:32}{catalog.summary(entry_point)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    sections = (
        tomllib.loads(args.settings.read_text(encoding="utf-8"))
        if args.settings
        else {}
    )
    settings = Settings.from_sections(sections)
    try:
        result = args.action(build_session(args.master), args, settings)
    except InputError as error:
        print(f"orderlens: {error}", file=sys.stderr)
        return 1
    result.show(_SHOWN_ROWS, truncate=40)
    return 0
