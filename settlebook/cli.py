"""Run any report or job from the command line. Its keyword parameters become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from settlebook.dashboards.measures import Slicers
from settlebook.registry import discover_queries
from settlebook.session import get_session
from settlebook.sources.csv_files import write_csv

logger = logging.getLogger("settlebook")


def _read_properties(path: str) -> dict[str, str]:
    """Read connection properties from a file, which keeps passwords out of the process list."""
    lines = [
        line
        for line in Path(path).read_text().splitlines()
        if "=" in line and not line.startswith("#")
    ]
    return {
        key.strip(): value.strip()
        for key, value in (line.split("=", 1) for line in lines)
    }


# argparse settings by type annotation. Parameters of other types are only available from Python.
_OPTIONS = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, str]": {"type": _read_properties, "metavar": "FILE"},
}
_TARGETS = ("destination", "url")


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> int:
    """Run the requested query and return an exit code for schedulers: 0 on success, 1 on failure."""
    options = vars(_build_parser(queries or discover_queries()).parse_args(argv))
    query, output_path, as_csv, num_rows = (
        options.pop(name) for name in ("query", "out", "csv", "show")
    )
    if "slicers" in inspect.signature(query).parameters:
        options["slicers"] = Slicers(
            **{
                name: options.pop(name)
                for name in inspect.signature(Slicers).parameters
            }
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result_df = query(get_session(), **options)
        if output_path is None:
            result_df.show(num_rows, truncate=False)
        elif as_csv:
            write_csv(result_df, output_path, mode="errorifexists")
        else:
            result_df.write.parquet(output_path)
    except Exception:
        logger.exception("%s failed", query.__name__)
        return 1
    logger.info("%s succeeded", query.__name__)
    return 0


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="settlebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="the folder of the tables")
        _add_parameters(subparser, query)
        subparser.add_argument(
            "--out", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument(
            "--csv",
            action="store_true",
            help="with --out: write CSV instead of Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to show (default: 40)",
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add the query's parameters as command-line options.

    Jobs require an output target. Without one, they would report success but lose their temporary output on exit.
    """
    parameters = list(inspect.signature(query).parameters.values())[2:]
    if "slicers" in inspect.signature(query).parameters:
        parameters += inspect.signature(Slicers).parameters.values()
    is_job = any(parameter.name in _TARGETS for parameter in parameters)
    target_group = (
        parser.add_mutually_exclusive_group(required=True) if is_job else None
    )
    for parameter in parameters:
        option_kwargs = _OPTIONS.get(parameter.annotation.removesuffix(" | None"))
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.name in _TARGETS:
            target_group.add_argument(flag)
        elif option_kwargs is not None:
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
