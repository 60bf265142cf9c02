"""Command-line interface with one subcommand per function in :mod:`quotemill.commands`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from quotemill.catalog import QUERIES
from quotemill.commands import COMMANDS, STREAMS, TABLE_COUNTS
from quotemill.session import build_session

# Allowed argument values, keyed by parameter name.
_CHOICES = {
    "query": sorted(QUERIES),
    "stream": list(STREAMS),
    "count": list(TABLE_COUNTS),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using the command and query docstrings as help text."""
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Word statistics over quotes."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, command in COMMANDS.items():
        subparser = subcommands.add_parser(
            name,
            help=_docstring_summary(command),
            description=inspect.getdoc(command),
            epilog=_format_query_list() if name == "query" else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_parameter(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    command = COMMANDS[args.pop("command")]
    return command(build_session(args.pop("master")), **args) or 0


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as a positional argument, or as an option if it is keyword-only."""
    name, default = parameter.name, parameter.default
    flag = "--" + name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        metavar = name if name == "query" else None
        parser.add_argument(name, choices=_CHOICES.get(name), metavar=metavar)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {_docstring_summary(query)}"
        for name, query in sorted(QUERIES.items())
    )
    return "\n".join(["queries:", *entries])
