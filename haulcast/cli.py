"""Command-line interface: `python -m haulcast JOB --source DIR --store DIR`."""

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from haulcast.clock import SITE_ZONE, Period, RunClock
from haulcast.plans import (
    backtesting,
    cleaning,
    collection,
    development,
    evaluation,
    exploration,
    imports,
    labelling,
    networks,
    preparation,
    regressors,
    retraining,
    scoring,
    selection,
    synthesis,
    tuning,
)
from haulcast.session import build_session
from haulcast.streaming import ingest
from haulcast.streaming import labelling as live_labelling
from haulcast.streaming import scoring as live_scoring
from haulcast.streaming.landing import LandingZone

_JOB_MODULES = (
    collection,
    imports,
    labelling,
    cleaning,
    exploration,
    selection,
    preparation,
    retraining,
    backtesting,
    networks,
    regressors,
    tuning,
    development,
    scoring,
    evaluation,
    synthesis,
    ingest,
    live_labelling,
    live_scoring,
)

# Job registry: every public function in these modules whose first two parameters are `spark` and `source_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and not name.startswith("_")
    if list(inspect.signature(member).parameters)[:2] == ["spark", "source_dir"]
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "haulcast", description="Fuel estimation for a fleet of haul trucks."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--store",
            required=True,
            help="folder for stored tables, models and reports",
        )
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, show the first rows",
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a parameter or a field of one, as in bins=30 or recipe.schedule.epochs=100",
        )
        if parameters.keys() & {"clock", "period"}:
            command.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                help="default: now; repeat it to resume",
            )
            command.add_argument(
                "--zone", default=SITE_ZONE, help="the site's time zone"
            )
        if "landing" in parameters:
            command.add_argument(
                "--landing", required=True, help="folder in which files arrive"
            )
            command.add_argument(
                "--poll",
                help="keep running, and look for files at this interval, as in '5 minutes'",
            )
    return parser


def _apply_override(value, fields: Sequence[str], text: str):
    """Return `value` with the field at path `fields` set to `text`, parsed as a literal for non-string fields."""
    if fields:
        return dataclasses.replace(
            value,
            **{fields[0]: _apply_override(getattr(value, fields[0]), fields[1:], text)},
        )
    return text if isinstance(value, str) else ast.literal_eval(text)


def build_job_kwargs(options: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed command-line options."""
    parameters = inspect.signature(JOBS[options.job]).parameters
    cli_values = {"source_dir": options.source, "store_dir": options.store}
    if "zone" in options:
        run_time = options.run_time or datetime.now(UTC)
        clock = RunClock(
            run_time.replace(tzinfo=run_time.tzinfo or ZoneInfo(options.zone)),
            options.zone,
        )
        cli_values["clock"], cli_values["period"] = clock, Period(
            clock.label_period.first
        )
        cli_values["now"] = lambda: (
            clock.run_time if options.run_time else datetime.now(UTC)
        )
    if "landing" in options:
        cli_values["landing"] = LandingZone(options.landing, poll=options.poll)
    job_kwargs = {
        name: cli_values.get(name, param.default)
        for name, param in parameters.items()
        if name != "spark"
    }
    for override in options.set:
        path, _, text = override.partition("=")
        name, *fields = path.split(".")
        if name not in job_kwargs:
            raise SystemExit(
                f"{options.job} has no parameter '{name}'; it has {', '.join(job_kwargs)}"
            )
        job_kwargs[name] = _apply_override(job_kwargs[name], fields, text)
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log = logging.getLogger("haulcast")
    log.setLevel(logging.INFO)
    job_kwargs = build_job_kwargs(options)
    log.info("Running %s with %s", options.job, job_kwargs)
    result = JOBS[options.job](build_session(), **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
