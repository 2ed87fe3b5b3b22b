"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from tallyfleet.functions.clock import DatetimeLike, as_utc
from tallyfleet.jobs import get_all_jobs
from tallyfleet.session import build_session
from tallyfleet.sources.inputs import Intake


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a job from `jobs` (default: the telemetry jobs) and show its result or write it as Parquet."""
    parser = _build_parser(jobs or get_all_jobs())
    options = vars(parser.parse_args(argv))
    job, data_dir, master, output_path, n_rows = map(
        options.pop, ("job", "data_dir", "master", "result", "rows")
    )
    if "interval" in options:
        options["intake"] = Intake(options.pop("max_files"), options.pop("interval"))
    try:
        result_df = job(build_session(master), data_dir, **options)
    except ValueError as error:
        parser.exit(2, f"{job.__name__}: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=60)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyfleet", description="Run a Spark job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit says so"
        )
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to, instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    converters = {
        str: str,
        str | None: str,
        int: int,
        int | None: int,
        DatetimeLike: _moment,
    }
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.annotation is Intake:
            parser.add_argument(
                "--max-files", type=int, help="the most files to take in one batch"
            )
            parser.add_argument(
                "--interval",
                help='keep running, with a batch every "10 seconds" for example',
            )
        elif parameter.annotation in converters:
            option = "--" + parameter.name.replace("_", "-")
            converter = converters[parameter.annotation]
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _moment(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else as_utc(text)
