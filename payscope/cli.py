"""Command-line interface: `payscope <job> <data folder> [options]`, with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from payscope.plans.catalog import get_all_jobs
from payscope.session import build_session
from payscope.sources.warehouse import Warehouse

_INJECTED_PARAMS = ("spark", "data_dir", "warehouse")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that exposes each job's keyword parameters as options."""
    parser = argparse.ArgumentParser(
        prog="payscope", description="Run a salary job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_all_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--database", help="metastore database to write to (default: a trial)"
        )
        subparser.add_argument(
            "--save-as", metavar="TABLE", help="also keep the result as a table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        for parameter in _get_job_options(job):
            flag = "--" + parameter.name.replace("_", "-")
            kwargs = {
                "default": parameter.default,
                **_get_argument_kwargs(parameter.default),
            }
            subparser.add_argument(flag, help="default: %(default)s", **kwargs)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and print the first rows of its result."""
    job = get_all_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    warehouse = Warehouse(spark, args.database) if args.database else None
    if "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = warehouse
    result_df = job(spark, args.data_dir, **options)
    if args.save_as:
        result_df = warehouse.replace(args.save_as, result_df)
    result_df.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the job in its own Spark session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.save_as and not args.database:
        parser.error("--save-as needs --database")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("payscope").setLevel(logging.INFO)
    # A metastore is required to persist tables across runs.
    catalog_conf = {"spark.sql.catalogImplementation": "hive"} if args.database else {}
    with build_session(settings=catalog_conf) as spark:
        run(spark, args)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in _INJECTED_PARAMS
    ]


def _get_argument_kwargs(default) -> dict:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, datetime):
        return {"type": datetime.fromisoformat}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    return {"type": str if default is None else type(default)}
