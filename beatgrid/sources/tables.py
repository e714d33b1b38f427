"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatgrid.sources.files import Folder, ManagedFolder

# Existing data folders written by this process, keyed by table path. Only these are eligible for cleanup.
_MANAGED_FOLDERS: dict[str, list[ManagedFolder]] = defaultdict(list)


@dataclass(frozen=True)
class _TableVersion:
    """Metadata for a version, identified by its data `folder`. Its partitions (`parts`) may be in earlier folders."""

    number: int = 0
    folder: str | None = None
    schema: dict | None = None
    labels: Sequence[str] = ()
    parts: Sequence[str] = ()

    @property
    def folders(self) -> set[str]:
        return {self.folder, *(part.partition("/")[0] for part in self.parts)}


class Table:
    """A table that commits each version by writing a new data folder and then a small pointer file.

    Spark's overwrite mode deletes the old data before writing the new. With this table, a job that fails at any
    point leaves the previous version readable, and a new version can be computed from the old one.
    Each version has labels identifying its inputs, so a rerun can skip completed work.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self._pointers = Folder(spark, self._root.path_of("_versions"))
        self._seen = _TableVersion()
        self._written: list[ManagedFolder] = []

    @property
    def version(self) -> str | None:
        """The current version ID, which changes with every commit, or None before the first write."""
        return self._latest().folder

    @property
    def labels(self) -> list[str]:
        """The labels of the current version."""
        return list(self._latest().labels)

    def read(self, version: str | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        return self._scan(self._named(version))

    def replace(
        self,
        df: DataFrame,
        labels: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
        options: Mapping[str, str] | None = None,
        only: Iterable[object] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the new version read from storage.

        With `only`, overwrite just the partitions with those values (which are not escaped) and those present
        in `df`, leaving all others untouched. `audit` receives the new version before the commit and can
        abort it by raising an exception.
        """
        folder = self._root.reserve("data")
        previous = self._latest()
        try:
            df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
                folder.path
            )
            partitions = self._parts(folder.name) if partition_by else []
            if only is not None:
                replaced = {part.partition("/")[2] for part in partitions} | {
                    f"{partition_by[0]}={value}" for value in only
                }
                partitions += [
                    part
                    for part in previous.parts
                    if part.partition("/")[2] not in replaced
                ]
            version = _TableVersion(
                previous.number + 1,
                folder.name,
                df.schema.jsonValue(),
                list(labels),
                partitions,
            )
            snapshot_df = self._scan(version)
            if audit:
                audit(snapshot_df)
        except BaseException:
            folder.discard()
            raise
        _MANAGED_FOLDERS[self._root.path].append(folder)
        self._pointers.create_text(
            _pointer_name(version.number), json.dumps(asdict(version))
        )
        self._seen = version
        # Keep long-running writers from accumulating old data, but retain the previous version for in-flight readers.
        self._written = self._discard(
            [*self._written, folder], version.folders | previous.folders
        )
        return snapshot_df

    def refresh(
        self, labels: Sequence[str], build_df: Callable[[], DataFrame], **kwargs
    ) -> DataFrame:
        """Overwrite the table with `build_df()`, unless the current version already has these labels."""
        return (
            self.read()
            if self.labels == list(labels)
            else self.replace(build_df(), labels, **kwargs)
        )

    def changed_since(self, version: str) -> list[str]:
        """Return the values of the partitions written or removed since the given version."""
        return sorted(
            {
                part.partition("=")[2]
                for part in {*self._named(version).parts} ^ {*self._latest().parts}
            }
        )

    def obsolete_folders(
        self, keep_previous: int = 0, pinned: Iterable[str] = ()
    ) -> list[str]:
        """List folders unused by the current version, the `keep_previous` versions before it and `pinned` versions."""
        retained = self._needed(keep_previous, pinned)
        return [
            self._root.path_of(name)
            for name in self._root.names("data-*")
            if name not in retained
        ]

    def clean(self, keep_previous: int = 0, pinned: Iterable[str] = ()) -> None:
        """Delete the `obsolete_folders` that were written by this process."""
        self._discard(
            list(_MANAGED_FOLDERS[self._root.path]), self._needed(keep_previous, pinned)
        )

    def _needed(self, keep_previous: int, pinned: Iterable[str]) -> set[str]:
        versions = [
            *islice(self._history(), keep_previous + 1),
            *map(self._named, pinned),
        ]
        return {folder for version in versions for folder in version.folders}

    def _discard(
        self, folders: list[ManagedFolder], retained: set[str]
    ) -> list[ManagedFolder]:
        """Delete the folders not named in `retained` and return the rest."""
        managed_folders = _MANAGED_FOLDERS[self._root.path]
        for folder in folders:
            if folder.name not in retained and folder in managed_folders:
                folder.discard()
                managed_folders.remove(folder)
        return [folder for folder in folders if folder.name in retained]

    def _named(self, folder: str | None) -> _TableVersion:
        for version in self._history():
            if folder in (None, version.folder):
                return version
        raise FileNotFoundError(
            f"no {folder or 'table'} has been written to {self._root.path}"
        )

    def _history(self) -> Iterator[_TableVersion]:
        """Iterate over all versions, latest first."""
        latest = self._latest()
        return (
            latest if number == latest.number else self._load(number)
            for number in range(latest.number, 0, -1)
        )

    def _latest(self) -> _TableVersion:
        latest = self._seen
        # Streaming jobs create many versions, so find the latest with an exponential search.
        number, step = latest.number, 1
        while step:
            if self._pointers.contains(_pointer_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > latest.number:
            self._seen = latest = self._load(number)
        return latest

    def _load(self, number: int) -> _TableVersion:
        pointer = json.loads(self._pointers.read_text(_pointer_name(number)))
        # A pointer without a `parts` key refers to all partitions in its own data folder.
        return (
            _TableVersion(**pointer)
            if "parts" in pointer
            else _TableVersion(**pointer, parts=self._parts(pointer["folder"]))
        )

    def _parts(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._root.names(f"{folder}/*=*")]

    def _scan(self, version: _TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        # These options enable partition discovery across multiple data folders.
        reader = self.spark.read.schema(schema).options(
            basePath=self._root.path, ignoreInvalidPartitionPaths=True
        )
        df = reader.parquet(*map(self._root.path_of, version.parts or [version.folder]))
        return df.selectExpr(*[f"`{name}`" for name in schema.names])


def _pointer_name(number: int) -> str:
    return f"{number:010d}.json"
