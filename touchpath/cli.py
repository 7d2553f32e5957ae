"""Command-line interface that exposes each job and warehouse maintenance task as a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from touchpath import registry
from touchpath.incremental import erasure, shards
from touchpath.incremental.update import apply_new_loads
from touchpath.plans import build
from touchpath.session import start_session
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.export import ShardDay
from touchpath.sources.json_lines import read_line_files
from touchpath.streaming.streams import STREAMS

PREVIEW_ROWS = 30


def resume(spark: SparkSession, target: str) -> DataFrame:
    """Resume an interrupted warehouse build, keeping the models it already published."""
    return build.resume(Warehouse(spark, target))


def update(spark: SparkSession, target: str) -> DataFrame:
    """Incrementally update a warehouse with the events loaded since the last run."""
    warehouse = Warehouse(spark, target)
    apply_new_loads(warehouse)
    return build.report(warehouse)


def rebuild(
    spark: SparkSession, target: str, models: Sequence[str], with_inputs: bool = False
) -> DataFrame:
    """Rebuild the selected models from their published inputs and report their data test results."""
    return build.rebuild(Warehouse(spark, target), models, with_inputs)


def erase(spark: SparkSession, target: str, cookies: str) -> DataFrame:
    """Erase all warehouse data for the visitors listed in a Parquet table of ``user_pseudo_id`` values."""
    warehouse = Warehouse(spark, target)
    erasure.erase(warehouse, spark.read.parquet(cookies))
    return build.report(warehouse)


def register(spark: SparkSession, target: str) -> DataFrame:
    """Register a warehouse's models in the session catalog as ``layer.model`` and keep them in sync."""
    warehouse = Warehouse(spark, target)
    warehouse.register([model.table for model in build.completed_models(warehouse)])
    return build.report(warehouse)


def retest(spark: SparkSession, target: str) -> DataFrame:
    """Rerun the data tests against a warehouse's current models."""
    warehouse = Warehouse(spark, target)
    build.rerun_data_tests(warehouse)
    return build.data_test_results(warehouse)


def load(spark: SparkSession, files: str, target: str) -> DataFrame:
    """Load new lines from a directory of JSON Lines files and return cumulative line counts by status."""
    warehouse = Warehouse(spark, target)
    shards.load_lines(warehouse, read_line_files(spark, files))
    return shards.load_report(warehouse).groupBy("status").count()


def follow(
    spark: SparkSession, stream: str, landing: str, target: str, every_seconds: int = 0
) -> DataFrame:
    """Run a stream on a landing directory until all available files are processed, or indefinitely at an interval."""
    warehouse = Warehouse(spark, target)
    STREAMS[stream].follow(
        landing, warehouse, timedelta(seconds=every_seconds) or None
    ).awaitTermination()
    return STREAMS[stream].read(warehouse)


MAINTENANCE_COMMANDS = (resume, update, rebuild, erase, register, retest, load, follow)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


# argparse settings for each parameter type. Parameters of other types are only available to Python callers.
# Date and time defaults are overridden here, so a command never runs with the example dates.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    timedelta: {"type": _hours, "metavar": "HOURS"},
    Sequence[str]: {"nargs": "*"},
    ShardDay: {"metavar": "YYYYMMDD", "default": None, "required": True},
    datetime: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "default": None,
        "required": True,
    },
    datetime
    | None: {"type": datetime.fromisoformat, "metavar": "TIME", "default": None},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "default": (),
        "nargs": "+",
    },
}


def _add_command(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    type_hints = get_type_hints(job)
    for param in list(inspect.signature(job).parameters.values())[1:]:
        if param.default is param.empty:
            choices = STREAMS if param.name == "stream" else None
            parser.add_argument(
                param.name,
                choices=choices,
                **_ARGPARSE_KWARGS_BY_TYPE[type_hints[param.name]],
            )
        elif type_hints[param.name] in _ARGPARSE_KWARGS_BY_TYPE:
            flag = "--" + param.name.replace("_", "-")
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[type_hints[param.name]]
            parser.add_argument(
                flag, help="default: %(default)s", **{"default": param.default} | kwargs
            )
    parser.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of showing it",
    )
    parser.set_defaults(job=job)


def build_parser(jobs: Iterable[registry.Job] = ()) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to all attribution jobs and maintenance commands."""
    parser = argparse.ArgumentParser(
        prog="touchpath", description="Run one of these jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs or (*registry.all_jobs().values(), *MAINTENANCE_COMMANDS):
        _add_command(subparsers, job.__name__, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Iterable[registry.Job] = ()) -> int:
    """Run one command, and show or write its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = job(start_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
    return 0
