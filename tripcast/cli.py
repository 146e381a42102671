"""Command-line interface: `python -m tripcast JOB INPUT [--output FOLDER] [--set OPTION=VALUE]...`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tripcast import plans, streaming
from tripcast.models.destination import Parameters
from tripcast.models.splitting import Regularisation
from tripcast.models.tuning import parameter_grid
from tripcast.session import build_session
from tripcast.sources.tables import Table

# Parsers for `--set` values, by option name. Options not listed here are parsed as JSON.
_OPTION_PARSERS: dict[str, Callable[[str], Any]] = {
    "model_path": str,
    "scores_path": str,
    "forget_after": str,
    "first_day": date.fromisoformat,
    "last_day": date.fromisoformat,
    "parameters": lambda text: Parameters(**json.loads(text)),
    "regularisation": lambda text: Regularisation(**json.loads(text)),
    "runs": lambda text: [Regularisation(**settings) for settings in json.loads(text)],
    "candidates": lambda text: parameter_grid(**json.loads(text)),
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that require only `spark` and `source`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                required = [
                    p.name
                    for p in inspect.signature(function).parameters.values()
                    if p.default is p.empty
                ]
                if (
                    required == ["spark", "source"]
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show its first rows or write the full result to `--result`."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    options = {
        name: _OPTION_PARSERS.get(name, json.loads)(text) for name, text in args.set
    }
    if args.output:
        options["output"] = args.output
    if (
        unknown_options := options.keys()
        - inspect.signature(jobs[args.job]).parameters.keys()
    ):
        parser.error(f"{args.job} does not take: {', '.join(sorted(unknown_options))}")
    if bool(args.input) == bool(args.table):
        parser.error("give either an input folder or --table for each input")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripcast").setLevel(logging.INFO)
    spark = build_session()
    result_df = jobs[args.job](spark, args.input or dict(args.table), **options)
    if args.result:
        Table(spark, args.result).replace(result_df)
    else:
        result_df.show()


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripcast", description="Predict where new users book first."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    pair_kwargs = {"action": "append", "default": [], "type": _pair}
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        defaults = ", ".join(
            f"{option}={value}" for option, value in (job.__kwdefaults__ or {}).items()
        )
        epilog = (
            f"Options for --set, with their defaults: {defaults}" if defaults else None
        )
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring, epilog=epilog
        )
        command.add_argument(
            "input", nargs="?", help="the folder that holds the input tables"
        )
        command.add_argument(
            "--table",
            metavar="NAME=LOCATION",
            help="one input, instead of a folder",
            **pair_kwargs,
        )
        command.add_argument(
            "--output",
            metavar="FOLDER",
            help="where the job keeps its tables, models and reports",
        )
        command.add_argument(
            "--result",
            metavar="FOLDER",
            help="store the returned rows instead of showing some",
        )
        command.add_argument(
            "--set",
            metavar="OPTION=VALUE",
            help="a keyword option of the job",
            **pair_kwargs,
        )
    return parser


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
