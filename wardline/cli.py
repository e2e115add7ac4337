"""CLI that exposes job parameters as options: `wardline <job> <data_dir> [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardline.model.settings import Settings
from wardline.plans import (
    audits,
    checks,
    exports,
    incremental,
    insights,
    loading,
    monitoring,
    preparation,
    scoring,
    stages,
    training,
)
from wardline.session import build_session
from wardline.streaming import ingest, models, watching

JOB_MODULES = (
    *(loading, stages, exports, incremental, checks, audits, insights),
    *(preparation, training, scoring, monitoring),
    *(ingest, watching, models),
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `JOB_MODULES` that require only a session and an input."""

    def is_job(func: Callable) -> bool:
        required = [
            param.name
            for param in _get_parameters(func)
            if param.default is param.empty
        ]
        return required in (
            ["spark", source] for source in ("data_dir", "data_path", "database")
        )

    return {
        name: func
        for module in JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and is_job(func)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Run one job and show its rows."
    )
    parser.add_argument("--master", help="by default, the one given to spark-submit")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for param in _get_parameters(job)[1:]:
            is_settings = param.annotation is Settings
            for option in _get_parameters(Settings) if is_settings else [param]:
                _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, master, n_rows = (args.pop(name) for name in ("job", "master", "show"))
    if "settings" in inspect.signature(job).parameters:
        settings_kwargs = {
            param.name: args.pop(param.name) for param in _get_parameters(Settings)
        }
        args["settings"] = Settings(**settings_kwargs)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    job(build_session(master), **args).show(n_rows)


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(func).parameters.values())


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if param.default is param.empty:
        parser.add_argument(param.name)
        return
    arg_type, *_ = typing.get_args(param.annotation) or [param.annotation]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(param.annotation) is tuple:
        kwargs = {"type": arg_type, "nargs": "+"}
    else:
        kwargs = {"type": arg_type}
    option = "--" + param.name.replace("_", "-")
    parser.add_argument(
        option, default=param.default, help="default: %(default)s", **kwargs
    )
