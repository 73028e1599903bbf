"""Command-line interface for running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wearwatch.plans import (
    anomalies,
    features,
    ingest,
    quality,
    refresh,
    release,
    scoring,
    streams,
    training,
)
from wearwatch.session import build_session
from wearwatch.sources.scratch import scratch_scope
from wearwatch.sources.tables import replace_table

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: getattr(module, name)
    for module in (
        ingest,
        quality,
        anomalies,
        features,
        refresh,
        training,
        release,
        scoring,
        streams,
    )
    for name in module.__all__
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job and show the first rows of its result. Save the full result if an output directory is given."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = parse_job_options(job, args.set)
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        parser.error(f"bad --set for {args.job}: {error}")
    if "output_dir" in options:
        options["output_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wearwatch").setLevel(logging.INFO)
    with scratch_scope():
        result_df = job(build_session(args.master), args.input, **options)
        if args.output:
            result_df = replace_table(
                result_df, f"{args.output}/job_results/{args.job}"
            )
        result_df.show(truncate=40)


def parse_job_options(job: Job, overrides: Sequence[str]) -> dict[str, object]:
    """Return the job's default arguments with overrides applied, e.g. ``count=5`` or ``detector.test.alpha=0.01``."""
    parameters = inspect.signature(job).parameters.values()
    options = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    for override in overrides:
        path, raw_value = override.split("=", 1)
        name, *fields = path.split(".")
        options[name] = _replace_nested_field(
            options[name], fields, _parse_value(raw_value)
        )
    return options


def _replace_nested_field(
    current: object, fields: Sequence[str], value: object
) -> object:
    if not fields:
        return value
    return replace(
        current,
        **{
            fields[0]: _replace_nested_field(
                getattr(current, fields[0]), fields[1:], value
            )
        },
    )


def _parse_value(raw_value: str) -> object:
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value
    return tuple(value) if isinstance(value, list) else value


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("wearwatch", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        defaults = [
            f"{key}={value}"
            for key, value in parse_job_options(job, []).items()
            if key != "output_dir"
        ]
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "input",
            help="folder of input tables, or of files for the jobs that read CSV",
        )
        subparser.add_argument(
            "--output",
            help="folder for the job's tables, models, reports and checkpoints",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        options_help = (
            f"change an option; the defaults are {', '.join(defaults) or 'none'}"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=options_help,
        )
    return parser
