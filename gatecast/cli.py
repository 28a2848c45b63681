"""The command line: run the study on CSV files, train and apply a forecaster, or run a named job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gatecast.flights.forecaster import Forecaster
from gatecast.flights.preparation import read_records
from gatecast.flights.study import study_files
from gatecast.queries import (
    features,
    files,
    models,
    preparation,
    profiles,
    service,
    studies,
)
from gatecast.reporting import to_console, to_folder
from gatecast.session import start_session

MAX_DISPLAY_ROWS = 70


def get_named_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``gatecast.queries``, keyed by name."""
    return {
        name: job
        for module in (files, preparation, profiles, features, models, studies, service)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    study = add_command("study", _study)
    train = add_command("train", _train)
    score = add_command("score", _score)
    run = add_command("run", _run)
    add_command("jobs", _jobs)
    for command in (study, train):
        command.add_argument(
            "paths", nargs="+", help="plain or BZ2 CSV files, folders or patterns"
        )
    for command in (train, score):
        command.add_argument(
            "--model", required=True, help="the folder of the saved forecaster"
        )
    for command in (study, score, run):
        command.add_argument(
            "--output", help="write Parquet to this new folder instead of printing"
        )
    study.add_argument(
        "--mllib",
        action="store_true",
        help="grow the trees with MLlib, which is slow on wide vectors",
    )
    score.add_argument("takeoffs", help="a Parquet table of take-off messages")
    run.add_argument(
        "job", choices=get_named_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run.add_argument("data_dir", help="the folder of Parquet tables that the job reads")
    run.add_argument(
        "--folder",
        help="a lasting folder for the job's tables, model and stream progress",
    )
    return parser


def _study(options: argparse.Namespace) -> None:
    """Explore on-time CSV files and compare ten arrival-delay models on them."""
    report = to_folder(options.output) if options.output else to_console
    comparison_df = study_files(start_session(), options.paths, report, options.mllib)
    _write_or_show(comparison_df, options.output and f"{options.output}/comparison")


def _train(options: argparse.Namespace) -> None:
    """Train a forecaster on on-time CSV files and save it."""
    Forecaster.train(read_records(start_session(), options.paths)).save(options.model)


def _score(options: argparse.Namespace) -> None:
    """Predict the arrival delay of take-off messages with a saved forecaster."""
    spark = start_session()
    forecaster = Forecaster.load(spark, options.model)
    _write_or_show(
        forecaster.score_messages(spark.read.parquet(options.takeoffs)), options.output
    )


def _run(options: argparse.Namespace) -> None:
    """Run a named job on a data folder."""
    job = get_named_jobs()[options.job]
    job_kwargs = {"folder": options.folder} if options.folder else {}
    if job_kwargs and "folder" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps nothing between runs, so it takes no --folder"
        )
    _write_or_show(job(start_session(), options.data_dir, **job_kwargs), options.output)


def _jobs(_: argparse.Namespace) -> None:
    """List the named jobs."""
    print(
        "\n".join(
            f"{name:28}{job.__doc__.splitlines()[0]}"
            for name, job in get_named_jobs().items()
        )
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS)
