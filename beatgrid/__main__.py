"""Command-line interface: `python -m beatgrid COMMAND SOURCE [options]`. Omit the command to list all commands."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date

from beatgrid.commands import COMMAND_GROUPS, Command
from beatgrid.session import build_session
from beatgrid.sources.layouts import WAREHOUSE_SOURCES, Layout
from beatgrid.streaming.feed import Feed
from beatgrid.warehouse.city import City


def main(
    argv: Sequence[str] | None = None,
    groups: Mapping[str, Mapping[str, Command]] = COMMAND_GROUPS,
) -> None:
    """Run a command and either show its result or write it as Parquet to a new folder."""
    commands = {
        name: command for group in groups.values() for name, command in group.items()
    }
    options = vars(_build_parser(commands).parse_args(argv))
    name = options.pop("command")
    if name is None:
        print(format_command_list(groups))
        return
    spark_conf = dict(options.pop("conf"))
    output = options.pop("output")
    show_limit = options.pop("show")
    if "columns" in options:
        format_options = {
            key: options.pop(key) for key in ("date_format", "binary_shapes")
        }
        options["layouts"] = _layouts(dict(options.pop("columns")), format_options)
    if "inbox" in options:
        feed_options = {
            key: options.pop(key)
            for key in ("files_per_batch", "every", "state_partitions", "layouts")
        }
        options["feed"] = Feed(
            options.pop("inbox") or options["source"], **feed_options
        )
    spark = build_session(f"beatgrid {name}", spark_conf)
    with ExitStack() as stack:
        if "City" in inspect.signature(commands[name]).parameters["source"].annotation:
            options["source"] = stack.enter_context(City.of(spark, options["source"]))
        result = commands[name](spark, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(show_limit, truncate=60)


def format_command_list(
    groups: Mapping[str, Mapping[str, Command]] = COMMAND_GROUPS,
) -> str:
    """List all commands by group, each with the first line of its docstring."""
    lines = []
    for group, commands in groups.items():
        lines += [
            group,
            *(
                f"  {name:34}{command.__doc__.splitlines()[0]}"
                for name, command in commands.items()
            ),
            "",
        ]
    return "\n".join(lines)


def _build_parser(commands: Mapping[str, Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="beatgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND")
    for name, command in commands.items():
        _add_command_options(
            subparsers.add_parser(name, description=command.__doc__), command
        )
    return parser


def _add_command_options(parser: argparse.ArgumentParser, command: Command) -> None:
    """Add the common options, plus options for the command's parameters after `spark` and `source`."""
    add = parser.add_argument
    add(
        "source",
        help="folder of raw tables, or of a warehouse for the analyses of facts",
    )
    add(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    add("--output", help="write the whole result as Parquet to this new folder")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to show without --output",
    )
    for name, parameter in list(inspect.signature(command).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "target":
            add(flag, required=True, help="folder that keeps the job's tables")
        elif name == "feed":
            add(
                "--inbox",
                help="folder in which crime files arrive; the source by default",
            )
            add("--files-per-batch", type=int, default=Feed.files_per_batch)
            add(
                "--every",
                help="keep running and look for files this often, such as '1 minute'",
            )
            add(
                "--state-partitions",
                type=int,
                help="fixed at the first start; one per core by default",
            )
            _add_layout_options(parser)
        elif name == "layouts":
            _add_layout_options(parser)
        elif isinstance(default, date):
            add(
                flag,
                type=date.fromisoformat,
                default=default,
                help=f"default: {default}",
            )
        elif default is False:
            add(flag, action="store_true")
        else:
            add(flag, type=type(default), default=default, help=f"default: {default!r}")


def _add_layout_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--date-format",
        default=Layout.date_format,
        help="pattern of the dates in CSV files",
    )
    add(
        "--binary-shapes",
        action="store_true",
        help="outlines are hexadecimal well-known binary",
    )
    add(
        "--columns",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="TABLE=A,B",
        help="its first columns",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _layouts(leading_columns: dict[str, str], format_options: dict) -> list[Layout]:
    layouts = {
        layout.name: replace(layout, **format_options) for layout in WAREHOUSE_SOURCES
    }
    for name, columns in leading_columns.items():
        layouts[name] = layouts[name].starting_with(*columns.split(","))
    return list(layouts.values())


if __name__ == "__main__":
    main()
