"""CLI entry point: `python -m tripcast.llm JOB FOLDER [--output FOLDER] [--model-path FILE] [--result FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from tripcast.llm import queries
from tripcast.session import build_session

_OPTIONS = {
    "output": "where the job keeps its shards or its index",
    "model_path": "a SentencePiece BPE model file",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus folder, then show its first rows or write the full result to `--result`."""
    parser = argparse.ArgumentParser(
        prog="tripcast.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        parameters = inspect.signature(job).parameters
        if job.__module__ == queries.__name__ and "folder" in parameters:
            command = subparsers.add_parser(
                name, help=inspect.getdoc(job), description=inspect.getdoc(job)
            )
            command.set_defaults(job=job)
            command.add_argument(
                "folder", help="the folder that holds the corpus tables"
            )
            command.add_argument(
                "--result",
                help="write the returned rows here as Parquet instead of showing some",
            )
            for option in sorted(_OPTIONS.keys() & parameters.keys()):
                command.add_argument(
                    f"--{option.replace('_', '-')}", help=_OPTIONS[option]
                )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
