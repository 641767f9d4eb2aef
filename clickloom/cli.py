"""Command-line interface. Options are generated from the function signatures in ``commands.COMMANDS``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.commands import COMMANDS
from clickloom.operators.visit_log import UserSample
from clickloom.profiles.model import Hyperparameters
from clickloom.session import build_session
from clickloom.sources.addresses import open_sink, open_topic
from clickloom.sources.outputs import OutputDirectory
from clickloom.sources.store import Store, Table
from clickloom.sources.topics import Sink, Topic
from clickloom.streaming.runs import StreamConfig

# Parameters of these types are expanded into one option per field.
_OPTION_GROUPS = (StreamConfig, UserSample, Hyperparameters)

_HELP_BY_TYPE = {
    Topic: "kafka://servers/topic, or a folder of Parquet messages",
    Sink: "kafka://servers/topic, or a folder",
    Store: "folder of the stored tables",
    OutputDirectory: "folder of an output that is replaced as a whole",
    Table: "name of the table in the store",
}
_HELP_BY_NAME = {
    "data": "folder with one <table>.parquet per table",
    "due": "epoch seconds; not later than now",
    "end": "epoch seconds, exclusive",
    "fields": "comma-separated names",
    "folder": "where the schema and the rejected lines are kept",
    "interval": "time between deliveries, such as '10 seconds'; without it the stream ends once it has caught up",
    "kind": "default name of a stored table, such as raw_events",
    "lateness": "seconds",
    "merge_every": "deliveries after which a stream merges the small folders it has added to a store",
    "panel": "JSON lines of further histories, with separate gender and age",
    "path": "input file or folder",
    "progress": "the stream's own folder for offsets and state",
    "schema_path": "an .avsc file",
    "start": "epoch seconds",
    "state_partitions": "parts of the state, fixed at the first start; by default chosen by the job",
    "tasks": "parts of the training set; by default one per core, if it is large enough",
    "width": "window width in seconds",
}


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS, program: str = "clickloom"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        program, description="Each command runs one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in jobs.items():
        description = inspect.getdoc(func).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            func,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = "clickloom",
) -> None:
    """Run a command, then await its streaming query or print its result."""
    args = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    result = _call(jobs[args.command], args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def _parameters(func: Callable) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each parameter, unwrapping ``X | None`` to ``X``."""
    hints = get_type_hints(func)
    for name, parameter in inspect.signature(func).parameters.items():
        is_optional = type(None) in get_args(hints[name])
        yield name, (
            get_args(hints[name])[0] if is_optional else hints[name]
        ), parameter.default


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, param_type, default in _parameters(func):
        flag = "--" + name.replace("_", "-")
        required = default is inspect.Parameter.empty
        if param_type in _OPTION_GROUPS:
            _add_options(parser, param_type)
        elif param_type is not SparkSession:
            help_text = _HELP_BY_NAME.get(name) or _HELP_BY_TYPE.get(param_type, "")
            parser.add_argument(
                flag,
                required=required,
                default=default.name if param_type is Table else default,
                type=param_type if param_type in (int, float) else str,
                choices=(
                    get_args(param_type) if get_origin(param_type) is Literal else None
                ),
                help=(
                    help_text
                    if required or default is None
                    else f"{help_text} (default: %(default)s)"
                ),
            )
        if param_type in (Topic, Sink):
            parser.add_argument(
                f"{flag}-option",
                nargs=2,
                action="append",
                default=[],
                metavar=("KEY", "VALUE"),
                help="passed to Spark",
            )


def _call(func: Callable, args: argparse.Namespace) -> Any:
    kwargs = {
        name: _resolve_argument(name, param_type, default, args)
        for name, param_type, default in _parameters(func)
    }
    return func(**kwargs)


def _resolve_argument(
    name: str, param_type: Any, default: Any, args: argparse.Namespace
) -> Any:
    """Resolve a parameter from the parsed arguments. The Spark session is created lazily on first use."""
    if param_type is SparkSession:
        return build_session()
    if param_type in _OPTION_GROUPS:
        return _call(param_type, args)
    value = getattr(args, name)
    if param_type in (Topic, Sink):
        return (open_topic if param_type is Topic else open_sink)(
            value, dict(getattr(args, f"{name}_option"))
        )
    if param_type in (Store, OutputDirectory) and value is not None:
        return param_type(build_session(), value)
    return default.named(value) if param_type is Table else value
