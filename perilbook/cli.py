"""CLI: ``perilbook JOB BOOK [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from perilbook.catalog import JOBS, Job
from perilbook.rules import Rules
from perilbook.session import build_session
from perilbook.sources import Sources, load_sources, sources_from_catalog
from perilbook.sources.sinks import FORMAT_OPTIONS, export_report
from perilbook.sources.workspace import path_exists
from perilbook.streaming.feed import FeedConfig

_ARG_TYPE_CONVERTERS = {date: date.fromisoformat, int: int, float: float, str: str}
_SPECIAL_PARAMETERS = ("spark", "book", "finance_dir", "rules", "feed")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, and write its result to files or show its first rows."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"perilbook {args.job}")
    try:
        if args.result and not args.replace and path_exists(spark, args.result):
            raise FileExistsError(
                f"{args.result} exists; name a new folder or add --replace"
            )
        job = JOBS[args.job]
        source_kwargs = (
            {"book": _load_sources_from_args(spark, args)} if "book" in args else {}
        )
        result_df = job(spark, **source_kwargs, **_build_job_kwargs(job, args))
    except (ValueError, FileExistsError) as error:
        print(f"perilbook: {error}", file=sys.stderr)
        return 1
    if args.result:
        export_report(result_df, args.result, args.result_format, args.replace)
    else:
        result_df.show(truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="perilbook", description="Exposure and premium jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(JOBS.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--result", help="a new folder for the result; without it, show rows"
        )
        subparser.add_argument(
            "--result-format", choices=FORMAT_OPTIONS, default="parquet"
        )
        subparser.add_argument(
            "--replace", action="store_true", help="archive an earlier result"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "book":
        parser.add_argument(
            "book", help="the folder of extracts, or the policy system's database"
        )
        finance = parser.add_mutually_exclusive_group()
        finance.add_argument(
            "--finance-dir", help="the folder of the finance tables, if separate"
        )
        finance.add_argument(
            "--finance-database", help="read catalog tables, finance's from here"
        )
        parser.add_argument(
            "--ledger", help="a folder to read in place of the extract fact_prem"
        )
    elif parameter.name == "rules":
        parser.add_argument(
            "--strict", action="store_true", help="fail on unreadable amounts"
        )
    elif parameter.name == "feed":
        parser.add_argument("--landing", help="the folder in which new files arrive")
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument("--poll-interval", help="keep running, as in '5 minutes'")
        parser.add_argument(
            "--table-buckets", type=int, default=FeedConfig.table_buckets
        )
    elif parameter.name == "output_dir":
        parser.add_argument(
            flag, help="where the job keeps its tables; without it, they are lost"
        )
    elif parameter.name == "asof":
        parser.add_argument(
            flag, type=date.fromisoformat, help="default: the current month start"
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif (
        parameter.name not in _SPECIAL_PARAMETERS
        and parameter.default is parameter.empty
    ):
        parser.add_argument(parameter.name)
    elif parameter.name not in _SPECIAL_PARAMETERS:
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        parser.add_argument(
            flag,
            type=_ARG_TYPE_CONVERTERS[arg_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def _load_sources_from_args(spark: SparkSession, args: argparse.Namespace) -> Sources:
    book = args.book
    if args.finance_database:
        book = sources_from_catalog(spark, args.book, args.finance_database)
    return load_sources(spark, book, args.finance_dir, args.ledger)


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    kwargs = {
        name: getattr(args, name)
        for name in parameters
        if name not in _SPECIAL_PARAMETERS
    }
    if "rules" in parameters:
        kwargs["rules"] = Rules(strict=args.strict)
    if "feed" in parameters:
        kwargs["feed"] = FeedConfig(
            args.landing, args.files_per_batch, args.poll_interval, args.table_buckets
        )
    return kwargs
