"""Command-line interface: ``python -m dipwatch <job> <input folder> [options]``.

Each job's options are derived from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from dipwatch.errors import DipwatchError
from dipwatch.plans import (
    backfill,
    daily,
    diagnostics,
    evaluation,
    exchange,
    folder_merge,
    history_store,
    intake,
    steps,
    studies,
    training,
    upkeep,
)
from dipwatch.runtime import build_session
from dipwatch.streaming import alerts, reviews, signals

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    daily,
    diagnostics,
    exchange,
    folder_merge,
    intake,
    upkeep,
    backfill,
    history_store,
    training,
    evaluation,
    studies,
    reviews,
    signals,
    alerts,
    steps,
)

# Date options are always required, so a scheduled job cannot silently fall back to a hard-coded default.
_DATE = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "output_dir": {
        "help": "folder for the job's tables (default: a new one under spark.checkpoint.dir)"
    },
    "model_dir": {
        "help": "output folder of a training job, whose bundle is used instead of the landed one"
    },
    "run_date": {**_DATE, "help": "the day to report on"},
    "run_dates": {**_DATE, "nargs": "+", "help": "the days to run for, in turn"},
    "since": {**_DATE, "help": "the first day to cover"},
    "until": {**_DATE, "help": "the last day to cover"},
    "cutoffs": {
        **_DATE,
        "nargs": "*",
        "help": "the days on which a new load starts; none for a single load",
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files of one source in a micro-batch",
    },
    "history_csv": {
        "help": "CSV file, or folder of them, that calibrates the crisis index"
    },
    "patch_dir": {"help": "folder of the games' patch logs as CSV"},
    "master_dir": {"help": "folder of master CSV files"},
    "data_dir": {"help": "folder of finance, review, trend and patch CSV files"},
    "history_dir": {
        "help": "output folder of history_extend, whose history is used instead of the landed one"
    },
    "newest_only": {
        "action": "store_true",
        "help": "read only the file that was modified last",
    },
    "max_fit_rows": {"type": int, "help": "the most labelled rows to fit on"},
    "strict": {
        "action": "store_true",
        "help": "fail on anything unreadable instead of reporting it",
    },
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public job-module functions whose first parameters are ``spark`` and ``input_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all share-price jobs."""
    return build_job_parser(
        "dipwatch", "Share-price risk signals for game publishers.", discover_jobs()
    )


def build_job_parser(
    prog: str,
    prog_description: str,
    jobs: Mapping[str, Job],
    option_specs: Mapping[str, dict] = _OPTIONS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and a flag for each job parameter listed in ``option_specs``."""
    parser = argparse.ArgumentParser(prog=prog, description=prog_description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="folder of the landed tables")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in option_specs:
                inferred_kwargs = {
                    "default": parameter.default,
                    "required": parameter.default is parameter.empty,
                }
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, **inferred_kwargs | option_specs[parameter.name]
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one share-price job and return the exit status."""
    return run_job(build_parser(), argv)


def run_job(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse ``argv`` with a parser from ``build_job_parser``, run the selected job and return the exit status."""
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dipwatch").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except DipwatchError as error:
        print(f"dipwatch: {error}", file=sys.stderr)
        return 1
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show(num_rows, truncate=False)
    return 0
