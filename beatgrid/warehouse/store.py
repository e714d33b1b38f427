"""Storage layout and table access for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.sources.files import Folder
from beatgrid.sources.tables import Table

# Listed in dependency order.
TABLES = (
    "communes",
    "neighborhoods",
    "subway_stations",
    "police_stations",
    "datetime",
    "crime_type",
    "crime_subtype",
    "crimes",
    "schools",
    "paths",
    "crime_statistics",
)


class Warehouse:
    """A folder with one subfolder per table, and each source's rejected rows under `quarantine`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables.setdefault(name, Table(self.spark, f"{self.path}/{name}"))
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def pin(self, name: str) -> str:
        """Return the `name@version` label a downstream table uses to record which version it was built from."""
        return f"{name}@{self.table(name).version}"

    def read_for(self, name: str, downstream_table: str) -> DataFrame:
        """Read a table at the version pinned by `downstream_table`, since a reload may have reassigned its keys."""
        return self.table(name).read(self.pins(downstream_table).get(name))

    def pins(self, name: str) -> dict[str, str]:
        """Return the upstream table versions that a table was built from."""
        return dict(
            label.split("@") for label in self.table(name).labels if "@" in label
        )

    def names(self) -> list[str]:
        """List all existing tables, including quarantine and delivery tables."""
        root = Folder(self.spark, self.path)
        top_level = root.names("[^_.]*")
        nested = [
            f"{parent}/{name}"
            for parent in top_level
            for name in root.names(f"{parent}/[^_.]*")
        ]
        return [
            name for name in top_level + nested if root.contains(f"{name}/_versions")
        ]

    def register_views(self) -> None:
        """Register a snapshot of each existing table in `TABLES` as a temporary view with the same name.

        During a reload, dimension views use the version referenced by the stored facts or path links.
        """
        dependents = {
            "datetime": "crimes",
            "crime_type": "crimes",
            "crime_subtype": "crimes",
            "schools": "paths",
        }
        for name in TABLES:
            if self.has(name):
                self.read_for(name, dependents.get(name, name)).createOrReplaceTempView(
                    name
                )
            else:
                self.spark.catalog.dropTempView(name)

    def has(self, name: str) -> bool:
        """Return whether a table has a committed version."""
        return self.table(name).version is not None
