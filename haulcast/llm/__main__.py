"""Command-line interface for the corpus jobs: `python -m haulcast.llm JOB --source DIR --output DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from haulcast.llm import queries
from haulcast.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(job) is queries and not name.startswith("_")
}
_DIR_OPTION_HELP = {
    "store_dir": "folder that keeps the totals between runs",
    "copy": "folder of the copy to check",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "haulcast.llm", description="Prepare a text corpus for language-model training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument(
            "--source",
            required=True,
            help="folder of documents.parquet or embeddings.parquet",
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        for parameter in _DIR_OPTION_HELP.keys() & inspect.signature(job).parameters:
            command.add_argument(
                f"--{parameter.removesuffix('_dir')}",
                dest=parameter,
                help=_DIR_OPTION_HELP[parameter],
            )
    options = parser.parse_args(argv)
    dir_kwargs = {
        name: value for name, value in vars(options).items() if name in _DIR_OPTION_HELP
    }
    JOBS[options.job](build_session(), options.source, **dir_kwargs).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
