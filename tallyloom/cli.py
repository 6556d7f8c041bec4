"""Command-line interface. Arguments and help come from each command's signature and docstring."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from tallyloom.commands import COMMANDS
from tallyloom.queries.catalog import all_queries
from tallyloom.session import open_session

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        if parameter.kind is parameter.VAR_KEYWORD:
            parser.add_argument(
                "--csv-option",
                action="append",
                type=_parse_key_value,
                metavar="KEY=VALUE",
                help="an option of Spark's CSV reader, such as multiLine=true",
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **argparse_kwargs)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(flag, default=parameter.default, **argparse_kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), description=description
        )
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    if name == "queries":
        for query_name, query in all_queries().items():
            print(f"{query_name:32}{_get_docstring_summary(query)}")
        return
    args |= dict(args.pop("csv_option", None) or ())
    try:
        COMMANDS[name](open_session(f"tallyloom {name}"), **args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        raise SystemExit(f"tallyloom {name}: {error}") from error
