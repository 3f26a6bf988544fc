"""Command-line entry point: `python -m gradeloom JOB DATA_DIR [WORK_DIR]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gradeloom.plans import (
    corpus,
    diagnostics,
    embeddings,
    grading,
    intake,
    labels,
    language,
    probe,
    ridge_graders,
    study,
    sweeps,
    training_sets,
    wording,
)
from gradeloom.session import session_builder
from gradeloom.streaming import jobs

JOB_MODULES = (
    intake,
    corpus,
    labels,
    language,
    wording,
    embeddings,
    training_sets,
    diagnostics,
    ridge_graders,
    sweeps,
    grading,
    probe,
    study,
    jobs,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `JOB_MODULES` whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and [*inspect.signature(function).parameters][:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gradeloom", description="Run one job and show its first rows."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
        for param in [*inspect.signature(job).parameters.values()][2:]:
            if param.name == "work_dir":
                subparser.add_argument(
                    "work_dir", help="folder for stages and reports; reuse it to resume"
                )
            else:
                subparser.add_argument(
                    f"--{param.name}", type=type(param.default), default=param.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gradeloom").setLevel(logging.INFO)

    spark = session_builder(job.__name__).getOrCreate()
    result_df = job(spark, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.parquet(output_dir)
    result_df.show()


if __name__ == "__main__":
    main()
