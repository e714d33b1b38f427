"""Command registry. Each command takes a SparkSession and a source, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from beatgrid.jobs import (
    checks,
    deliveries,
    extracts,
    maps,
    marts,
    publish,
    rebuild,
    refresh,
    upkeep,
)
from beatgrid.models import blocks, forecast, outbreaks, reports, rhythms
from beatgrid.plans import (
    boundaries,
    conformance,
    hotspots,
    paths,
    police,
    quality,
    siting,
    subway,
    trends,
)
from beatgrid.streaming import crimes

Command = Callable[..., DataFrame]


def discover_commands(*modules: ModuleType) -> dict[str, Command]:
    """Return the functions defined in `modules` whose first two parameters are `spark` and `source`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


COMMAND_GROUPS = {
    "Warehouse": discover_commands(
        rebuild, refresh, upkeep, publish, deliveries, extracts
    ),
    "Marts and maps": discover_commands(marts, maps),
    "Data quality": discover_commands(conformance, quality, checks),
    "Analyses": discover_commands(
        trends, subway, police, paths, hotspots, siting, boundaries
    ),
    "Models": discover_commands(forecast, blocks, reports, rhythms, outbreaks),
    "Streams": discover_commands(crimes),
}

COMMANDS = {
    name: command
    for group in COMMAND_GROUPS.values()
    for name, command in group.items()
}
