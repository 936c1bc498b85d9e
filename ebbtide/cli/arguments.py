"""Argument parsing and command dispatch."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from ebbtide.cli.commands import COMMANDS, run
from ebbtide.errors import EbbtideError
from ebbtide.functions.days import UTC, parse_day
from ebbtide.learning.forest import ForestSettings
from ebbtide.plans.layout import ReportTables
from ebbtide.queries.catalogue import get_standard_queries
from ebbtide.session import build_session


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"must be at least 1, not {text}")
    return int(text)


def share(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"must lie between 0 and 1, not {text}")
    return float(text)


def day(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def forest_settings(
    trees: int, depth: int, feature_list: list[str], partitions: int
) -> ForestSettings:
    return ForestSettings(trees, depth, tuple(feature_list), partitions=partitions)


def report_tables(
    sessions: str | None = None, crashes: str | None = None
) -> ReportTables | None:
    return ReportTables(sessions, crashes) if sessions and crashes else None


# Command parameters that are built from multiple CLI options.
OPTION_GROUPS: dict[str, Callable] = {
    "settings": forest_settings,
    "reports": report_tables,
}

# An option is required unless it has a default here or in the command's signature.
OPTIONS: dict[str, dict] = {
    "raw": {"help": "root of the raw log folders yyyy/MM/dd/<delivery>"},
    "store": {"help": "root of the daily usage folders yyyy/MM/dd"},
    "output": {"help": "root under which the job keeps what it writes"},
    "feature_path": {"help": "a saved feature table"},
    "app_features": {"help": "a table of further features by tdid"},
    "devices": {"help": "the handset catalogue"},
    "init_use": {"help": "a table of early usage by tdid"},
    "sessions": {
        "help": "the table of session reports, which the feature t_stay needs"
    },
    "crashes": {
        "help": "the table of crash reports, which the feature f_exception needs"
    },
    "merged_path": {"help": "the merged table; older content is replaced"},
    "forest": {"help": "a saved forest"},
    "scores": {
        "help": "root of the score folders yyyy/MM/dd, OUTPUT/scores of the score command"
    },
    "name": {
        "choices": get_standard_queries(),
        "metavar": "NAME",
        "help": "one of the standard runs below",
    },
    "data": {"help": "folder with one <table>.parquet for each input"},
    "app": {"help": "key of the app whose churn is predicted"},
    "apps": {"nargs": "+", "help": "keys of the apps to keep"},
    "start": {"type": day, "help": "first day, yyyy/MM/dd"},
    "end": {"type": day, "help": "last day, yyyy/MM/dd"},
    "watch_day": {
        "type": day,
        "help": "the day after the look-back and first of the label week, yyyy/MM/dd",
    },
    "watch_days": {"type": day, "nargs": "+", "help": "watch days, yyyy/MM/dd"},
    "period": {
        "type": positive,
        "default": 14,
        "help": "days of look-back (default %(default)s)",
    },
    "trees": {
        "type": positive,
        "default": ForestSettings.num_trees,
        "help": "number of trees (default %(default)s)",
    },
    "depth": {
        "type": positive,
        "default": ForestSettings.max_depth,
        "help": "depth of a tree (default %(default)s)",
    },
    "feature_list": {
        "nargs": "+",
        "default": ForestSettings.features,
        "help": "the features (default %(default)s)",
    },
    "partitions": {
        "type": positive,
        "default": ForestSettings.partitions,
        "help": "tasks that a training pass has",
    },
    "ratio": {
        "type": share,
        "help": "share of the retained rows to keep (default %(default)s)",
    },
    "split_by_user": {
        "action": "store_true",
        "default": False,
        "help": "hold out whole users, not single rows",
    },
    "resume": {
        "action": "store_true",
        "default": False,
        "help": "skip the days that an earlier attempt completed",
    },
    "zone": {
        "default": UTC,
        "help": "time zone in which times become days, such as Asia/Shanghai (default UTC)",
    },
    "every": {
        "default": None,
        "help": "keep running at an interval such as '5 minutes'; by default catch up and end",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbtide", description="Churn analytics for mobile apps on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        if command is run:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {query.__doc__}"
                for name, query in get_standard_queries().items()
            )
        for parameter in _get_parameters(command)[1:]:
            option_kwargs = dict(OPTIONS[parameter.name])
            if parameter.default is not parameter.empty:
                option_kwargs["default"] = parameter.default
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, required="default" not in option_kwargs, **option_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected command. On `EbbtideError`, print a one-line message and return exit status 1."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbtide").setLevel(logging.INFO)
    try:
        _call_with_options(
            command, {**options, "spark": build_session(f"ebbtide {command.__name__}")}
        )
    except EbbtideError as error:
        print(f"ebbtide: {error}", file=sys.stderr)
        return 1
    return 0


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return a function's parameters, recursively expanding option groups."""
    parameters = inspect.signature(function).parameters.items()
    return [
        option
        for name, param in parameters
        for option in (
            _get_parameters(OPTION_GROUPS[name]) if name in OPTION_GROUPS else [param]
        )
    ]


def _call_with_options(function: Callable, options: dict):
    names = inspect.signature(function).parameters
    return function(
        *[
            (
                _call_with_options(OPTION_GROUPS[name], options)
                if name in OPTION_GROUPS
                else options[name]
            )
            for name in names
        ]
    )
