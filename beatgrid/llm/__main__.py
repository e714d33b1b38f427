"""CLI entry point: `python -m beatgrid.llm COMMAND SOURCE [options]`. Lists all commands if none is given."""

from beatgrid.__main__ import main
from beatgrid.commands import discover_commands
from beatgrid.llm import queries

COMMAND_GROUPS = {"Training data": discover_commands(queries)}

if __name__ == "__main__":
    main(groups=COMMAND_GROUPS)
