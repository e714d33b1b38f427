"""Catalog of the raw tables in a source folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from beatgrid.concurrency import once
from beatgrid.sources.csv import MALFORMED, read_csv, stage_csv
from beatgrid.sources.files import Folder, digest
from beatgrid.sources.layouts import Layout
from beatgrid.sources.scratch import new_scratch_folder


class Sources:
    """Reads raw tables stored as `NAME.parquet` or any number of `NAME*.csv` paths, each a file or a folder.

    CSV is parsed once into a staging table in the shared folder, and `close` deletes the staging tables. `layouts`
    overrides the declared layouts by name, for files with a different column order or dialect.
    """

    def __init__(self, spark: SparkSession, path: str, layouts: Iterable[Layout] = ()):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._layouts = {layout.name: layout for layout in layouts}
        self._staging: dict[str, _StagingTable] = {}

    def __enter__(self) -> Sources:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the staging tables."""
        while self._staging:
            self._staging.popitem()[1].folder.discard()

    def read(self, layout: Layout) -> DataFrame:
        """Read a table, dropping malformed records."""
        if self._is_parquet(layout):
            return self.spark.read.schema(layout.schema).parquet(
                self._folder.path_of(self._pattern(layout))
            )
        return self.read_all(layout).filter(f"{MALFORMED} IS NULL").drop(MALFORMED)

    def read_all(self, layout: Layout) -> DataFrame:
        """Read all records; the `MALFORMED` column holds the raw text of those that do not match the layout."""
        if self._is_parquet(layout):
            return _with_null_malformed_column(self.read(layout))
        staging_table = _StagingTable(
            self._folder, self._pattern(layout), self._actual(layout)
        )
        return (
            self._staging.setdefault(layout.name, staging_table)
            .rows()
            .selectExpr(*layout.columns, MALFORMED)
        )

    def stream(self, layout: Layout, files_per_batch: int) -> DataFrame:
        """Stream the same records as `read_all`, picking up new files as they arrive."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark ignores files over a week older than the newest, but late-arriving files must be processed.
        reader = reader.option("maxFileAge", "36500d")
        # Wrap the name in braces to make it a glob, the only way a stream can read a single file.
        path = self._folder.path_of(f"{{{self._pattern(layout)}}}")
        if self._is_parquet(layout):
            return _with_null_malformed_column(
                reader.schema(layout.schema).parquet(path)
            )
        return read_csv(reader, path, self._actual(layout)).selectExpr(
            *layout.columns, MALFORMED
        )

    def fingerprint(self, layout: Layout) -> str:
        """Return a hash that changes when a table's files or layout change."""
        return digest(
            self._actual(layout), self._folder.fingerprint(self._pattern(layout))
        )

    def size(self, layout: Layout) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(self._folder.sizes(self._pattern(layout)).values())

    def _actual(self, layout: Layout) -> Layout:
        return self._layouts.get(layout.name, layout)

    def _is_parquet(self, layout: Layout) -> bool:
        has_parquet = self._folder.contains(f"{layout.name}.parquet")
        if has_parquet and (csv_names := self._folder.names(f"{layout.name}*.csv")):
            raise ValueError(
                f"{self._folder.path} has both {layout.name}.parquet and {', '.join(csv_names)}"
            )
        return has_parquet

    def _pattern(self, layout: Layout) -> str:
        return (
            f"{layout.name}.parquet"
            if self._is_parquet(layout)
            else f"{layout.name}*.csv"
        )


class _StagingTable:
    """Stages a table's CSV files as Parquet on first access."""

    def __init__(self, source: Folder, pattern: str, layout: Layout):
        self._source = source
        self._pattern = pattern
        self._layout = layout
        self.folder = new_scratch_folder(source.spark, "staging")

    @once
    def rows(self) -> DataFrame:
        files = list(self._source.sizes(self._pattern))
        if not files:
            raise FileNotFoundError(
                f"{self._source.path} has neither {self._layout.name}.parquet nor {self._pattern}"
            )
        return stage_csv(
            self._source.spark, files, self._layout, self.folder.reserve("attempt").path
        )


def _with_null_malformed_column(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"string(NULL) AS {MALFORMED}")
