"""Run a job from the command line: ``python -m casesift <job> <arguments>``, or via spark-submit.

A job's required parameters become positional arguments, and simple keyword parameters become
options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casesift.plans import (
    classifier,
    corpus,
    evaluation,
    feature_table,
    inspection,
    optimum,
    predictions,
    saved_runs,
    selection,
    sketches,
    training,
    vocabulary,
    wide,
)
from casesift.sources.models import publish_model, put_in_use
from casesift.sources.storage import read_upserted, fail_if_exists
from casesift.streaming import learning, monitoring, scoring

# Streaming state retains every message id, so default to RocksDB to keep it off the JVM heap.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

JOB_MODULES = (
    classifier,
    corpus,
    vocabulary,
    feature_table,
    training,
    selection,
    optimum,
    wide,
    predictions,
    evaluation,
    inspection,
    saved_runs,
    sketches,
    scoring,
    monitoring,
    learning,
)


def discover_jobs(modules: Sequence[ModuleType]) -> list[Callable]:
    """Return the functions defined in ``modules`` whose first parameter is ``spark``."""
    return [
        function
        for module in modules
        for function in vars(module).values()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    ]


JOBS = [*discover_jobs(JOB_MODULES), publish_model, put_in_use, read_upserted]


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casesift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result-dir", help="write the job's result here, as Parquet"
        )

        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            option = "--" + name.replace("_", "-")
            default = parameter.default
            help_text = f"default: {default}"
            if default is parameter.empty:
                subparser.add_argument(name)
            elif name == "output_dir":
                subparser.add_argument(option, required=True)
            elif name == "trigger":
                subparser.add_argument(
                    "--every",
                    dest=name,
                    metavar="INTERVAL",
                    type=lambda interval: {"processingTime": interval},
                    help="keep running, with a batch per interval, such as '1 minute'",
                )
            elif default is False:
                subparser.add_argument(option, action="store_true")
            elif isinstance(default, tuple):
                subparser.add_argument(
                    option, nargs="+", type=type(default[0]), help=help_text
                )
            elif default is not None:
                subparser.add_argument(option, type=type(default), help=help_text)
            elif parameter.annotation == str | None:
                subparser.add_argument(option)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    args = vars(build_parser(jobs).parse_args(argv))
    job = args.pop("job")
    result_dir = args.pop("result_dir", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casesift").setLevel(logging.INFO)

    spark = (
        SparkSession.builder.appName(f"casesift {job.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)
    if result_dir:
        fail_if_exists(spark, result_dir)
    result = job(spark, **args)

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and result_dir:
        result.write.parquet(result_dir)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


if __name__ == "__main__":
    main()
