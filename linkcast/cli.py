"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import dataclasses
import inspect
import json
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkcast.links import Link
from linkcast.plans import (
    arima_reports,
    capacity_reports,
    estimates,
    export_jobs,
    incremental,
    ingestion,
    issued_reports,
    link_folders,
    lstm_reports,
    lstm_updates,
    request_jobs,
    series_reports,
)
from linkcast.streaming import monitors

_JOB_MODULES = (
    capacity_reports,
    export_jobs,
    link_folders,
    request_jobs,
    arima_reports,
    lstm_reports,
    lstm_updates,
    series_reports,
    issued_reports,
    estimates,
    ingestion,
    incremental,
    monitors,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions that take a session and an input directory."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[1:2]
        in (["data_dir"], ["source"])
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then either show the first rows or write the full result to Parquet."""
    options = vars(_build_parser().parse_args(argv))
    job, input_dir, save_path, n_rows = (
        options.pop(name) for name in ("job", "input", "save", "show")
    )
    result = job(SparkSession.builder.getOrCreate(), input_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(n_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "linkcast", description="Capacity forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("input", help="the folder with the input tables or files")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        command.add_argument(
            "--save", metavar="PATH", help="write the result here, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        return {"action": "store_true"}
    if param_type is Link:
        return {
            "action": _StoreLink,
            "default": parameter.default,
            "nargs": len(Link._fields),
            "metavar": tuple(field.upper() for field in Link._fields),
        }
    if dataclasses.is_dataclass(param_type):
        return {
            "type": lambda text: param_type(**json.loads(text)),
            "default": parameter.default,
            "metavar": "JSON",
            "help": f"any of {json.dumps(dataclasses.asdict(parameter.default))}",
        }
    return {
        "type": param_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


class _StoreLink(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, Link(*values))
