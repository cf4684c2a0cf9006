"""Run a job from the command line, with ``python -m touchledger`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchledger.exchange.client import Transport, exchange_requests, http_transport
from touchledger.exchange.remote_run import remote_attribution_run
from touchledger.jobs import JOBS
from touchledger.loading.csv_loads import load_csv_folders
from touchledger.plans.batch import report_from_attribution, run_attribution
from touchledger.schemas import REQUESTS
from touchledger.session import build_session
from touchledger.sources.files import read_csv, read_journeys_json
from touchledger.sources.inputs import read_table
from touchledger.streaming.runner import Pace

API_KEY_ENV_VAR = "SCORING_API_KEY"


def _create_scoring_transport(url: str) -> Transport:
    return http_transport(url, {"x-api-key": os.environ[API_KEY_ENV_VAR]})


def send_requests(spark: SparkSession, source: str, output: str, url: str) -> DataFrame:
    """Send pending requests to the scoring service, authenticating with $SCORING_API_KEY."""
    return exchange_requests(
        read_table(spark, source, REQUESTS), _create_scoring_transport(url), output
    )


def run_remotely(
    spark: SparkSession,
    source: str,
    output: str,
    url: str,
    warehouse: str | None = None,
) -> DataFrame:
    """Run batch attribution using the scoring service, authenticating with $SCORING_API_KEY."""
    return remote_attribution_run(
        spark, source, output, _create_scoring_transport(url), warehouse
    )


_ENTRY_POINTS = (
    run_attribution,
    report_from_attribution,
    load_csv_folders,
    read_csv,
    read_journeys_json,
    send_requests,
    run_remotely,
)
COMMANDS = {entry.__name__: entry for entry in _ENTRY_POINTS} | JOBS

_NUMERIC_TYPES = {"int": int, "int | None": int, "Sequence[int]": int, "float": float}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation == "bool":
        kwargs = {"action": "store_true"}
    else:
        is_sequence = parameter.annotation.startswith("Sequence")
        kwargs = {
            "type": _NUMERIC_TYPES.get(parameter.annotation, str),
            "nargs": "+" if is_sequence else None,
        }
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}",
        **kwargs,
    )


def _parser() -> argparse.ArgumentParser:
    """Build the CLI parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="touchledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = dict(inspect.signature(job).parameters)
        del parameters["spark"]
        if parameters.pop("pace", None):
            parameters |= inspect.signature(Pace).parameters
        for parameter in parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the returned rows to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    if trigger_options := {
        f.name: options.pop(f.name)
        for f in dataclasses.fields(Pace)
        if f.name in options
    }:
        options["pace"] = Pace(**trigger_options)

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    result_df = COMMANDS[job_name](build_session(f"touchledger {job_name}"), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
