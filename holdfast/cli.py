"""Command-line interface with subcommands and options generated from ``holdfast.jobs``."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from holdfast import jobs
from holdfast.runtime import session_builder

_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="holdfast", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in vars(jobs).items():
        if inspect.isfunction(job) and job.__module__ == jobs.__name__:
            help_kwargs = {"help": job.__doc__, "description": job.__doc__}
            subparser = subparsers.add_parser(name.replace("_", "-"), **help_kwargs)
            subparser.set_defaults(job=job)
            for parameter in inspect.signature(job).parameters.values():
                if parameter.kind is parameter.KEYWORD_ONLY:
                    _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    job(session_builder(f"holdfast {job.__name__}").getOrCreate(), **options).show(
        truncate=40
    )


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    type_args = get_args(parameter.annotation)
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Literal:
        kwargs = {"choices": type_args}
    elif get_origin(annotation) is Sequence:
        kwargs = {"nargs": "+", "type": _PARSERS[type_args[0]]}
    else:
        kwargs = {"type": _PARSERS[annotation]}
    flag = f"--{parameter.name.replace('_', '-')}"
    required = parameter.default is parameter.empty
    parser.add_argument(flag, required=required, default=parameter.default, **kwargs)
