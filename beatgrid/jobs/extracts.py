"""A report table loaded incrementally from yearly extracts."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import checksum, exprs
from beatgrid.sources.files import Folder
from beatgrid.sources.scratch import resolve_output_folder
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.reports import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    conform_reports,
    in_yearly_extract,
)

# Spark's readers skip folders whose names start with an underscore.
_PENDING_DIR = "_pending"


class Extract(NamedTuple):
    """A named set of reports, with their checksum in `content`."""

    name: str
    reports: DataFrame
    content: str


class ExtractTable:
    """A table of reports, partitioned by report year and appended to one extract at a time.

    Each append attempt is written to a staging directory, recorded in a commit log, and only then moved into the
    year partitions, so an interrupted append is safe to retry. If an extract only gained rows, just those are added.
    If rows were deleted or changed, it supersedes its earlier delivery, whose files only `read` filters out.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)
        self._receipts = Folder(spark, self._root.path_of("_receipts"))

    def append(self, extract: Extract) -> bool:
        """Append an extract. Return False without writing if it is already stored with the same checksum."""
        commits = self._signed()
        if commits:
            self._release(commits[-1]["attempt"])
        last_commit = _latest(commits).get(extract.name)
        if last_commit and last_commit["content"] == extract.content:
            return False
        df = extract.reports.selectExpr(*REPORT_COLUMNS)
        base_attempts = []
        attempt = f"a{uuid.uuid4().hex}"
        if (
            last_commit
            and (stored_df := self._scan([last_commit]).drop("year"))
            .exceptAll(df)
            .isEmpty()
        ):
            df = df.exceptAll(stored_df)
            base_attempts = _get_attempts(last_commit)
        pending_path = self._root.path_of(f"{_PENDING_DIR}/{attempt}")
        df.selectExpr("*", "year(fecha) AS year").write.partitionBy("year").parquet(
            pending_path
        )
        commit = {
            "extract": extract.name,
            "content": extract.content,
            "attempt": attempt,
            "extends": base_attempts,
        }
        self._receipts.create_text(f"{len(commits):010d}.json", json.dumps(commit))
        self._release(attempt)
        return True

    def read(self) -> DataFrame:
        """Return the reports of all fully appended extracts, with their `year`."""
        commits = self._signed()
        if commits and self._pending_years(commits[-1]["attempt"]):
            commits.pop()
        return self._scan(_latest(commits).values())

    def _scan(self, commits: Iterable[dict]) -> DataFrame:
        spark = self._root.spark
        schema = f"{REPORT_SCHEMA}, year int"
        attempts = [attempt for commit in commits for attempt in _get_attempts(commit)]
        if not attempts:
            return spark.createDataFrame([], schema)
        df = spark.read.schema(f"{schema}, attempt string").parquet(self._root.path)
        return df.filter(df.attempt.isin(attempts)).drop("attempt")

    def _release(self, attempt: str) -> None:
        for partition in self._pending_years(attempt):
            self._root.move(
                f"{_PENDING_DIR}/{attempt}/{partition}",
                f"{partition}/attempt={attempt}",
            )

    def _pending_years(self, attempt: str) -> list[str]:
        return self._root.names(f"{_PENDING_DIR}/{attempt}/year=*")

    def _signed(self) -> list[dict]:
        return [
            json.loads(self._receipts.read_text(name))
            for name in self._receipts.names("[0-9]*.json")
        ]


def _latest(commits: list[dict]) -> dict[str, dict]:
    return {commit["extract"]: commit for commit in commits}


def _get_attempts(commit: dict) -> list[str]:
    """Return the IDs of all append attempts that make up an extract as of this commit."""
    return [*commit.get("extends", []), commit["attempt"]]


def find_yearly_extracts(city: RawCity) -> list[Extract]:
    """Find and checksum all extracts in one pass. Each extract's predicate is pushed down to its layout's scan."""
    reports_by_extract = city.reports().groupBy(
        *exprs("layout", "IF(layout = 1, year, extract_year)")
    )
    checksums_df = reports_by_extract.agg(*exprs(checksum(*REPORT_COLUMNS)))
    return [
        Extract(
            f"layout_{layout}_{'undated' if year is None else year}",
            conform_reports(
                {
                    layout: city.raw_crimes()[layout].filter(
                        in_yearly_extract(layout, year)
                    )
                }
            ),
            content_checksum,
        )
        for layout, year, content_checksum in sorted(checksums_df.collect(), key=str)
    ]


def append_extracts(
    spark: SparkSession, extracts: Iterable[Extract], target: str
) -> DataFrame:
    """Append each new or changed extract in a separate write and return totals per year and layout."""
    table = ExtractTable(spark, target)
    for extract in extracts:
        table.append(extract)
    agg_exprs = [
        "count(1) AS reports",
        "sum(hour) AS hour_sum",
        "min(fecha) AS first_date",
        "max(fecha) AS last_date",
    ]
    return table.read().groupBy("year", "layout").agg(*exprs(*agg_exprs))


def append_yearly_extracts(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Append the sources' yearly extracts to a report table partitioned by year, skipping unchanged extracts."""
    return append_extracts(
        spark,
        find_yearly_extracts(RawCity.of(spark, source)),
        resolve_output_folder(spark, target, "reports"),
    )
