"""Incremental crime file deliveries: strict line parsing and upserts of corrections into the stored rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatgrid.concurrency import run_concurrently
from beatgrid.frames import evaluate_once, exprs, union_all
from beatgrid.functions.text import (
    conforms_to_type,
    unquote_field,
    strip_carriage_return,
    split_raw_fields,
)
from beatgrid.operators.lookup import KeySet
from beatgrid.sources.catalog import Sources
from beatgrid.sources.csv import UnreadableFilesError
from beatgrid.sources.layouts import CRIME_LAYOUTS, CRIME_LINES, TEXT
from beatgrid.sources.scratch import checkpoint, resolve_output_folder, staged
from beatgrid.sources.tables import Table
from beatgrid.warehouse.reports import source_id

LINE_COLUMNS = ["file_name", "line_no", "layout"]
SOURCE_ID_JOIN_KEYS = {"_layout": "layout", "_number": "source_id"}

# Descriptive columns shared by both layouts. The content columns add the coordinates as strings.
_DESCRIPTION_COLUMNS = ["fecha", "franja_horaria", "tipo_delito", "subtipo_delito"]
_CONTENT_COLUMNS = [*_DESCRIPTION_COLUMNS, "lat_text", "lon_text"]

# One partition per file. Hashing the name avoids paths that would collide or be invalid on the file system.
_FILE_KEY_EXPR = "md5(file_name) AS file_key"


@contextmanager
def parsed_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Parse non-header lines once and yield their `fields` and rejection `reason`, staged until the context exits."""
    rejection_clauses = [
        f"WHEN layout = {layout_id} AND {condition} THEN '{reason}'"
        for layout_id, layout in CRIME_LAYOUTS.items()
        for reason, condition in [
            ("wrong_field_count", f"size(fields) != {len(layout.columns)}"),
            *(
                (
                    f"bad_{field.name}",
                    f"NOT {conforms_to_type(_field_expr(i), field.dataType)} AND {_field_expr(i)} IS NOT NULL",
                )
                for i, field in enumerate(layout.schema)
                if field.dataType != TEXT
            ),
        ]
    ]
    reason_expr = f"""CASE
        WHEN layout NOT IN {tuple(CRIME_LAYOUTS)} THEN 'unknown_layout'
        WHEN fields IS NULL THEN 'malformed_quoting'
        {" ".join(rejection_clauses)}
    END"""
    records = lines.filter("line_no != 1").selectExpr(
        "*", f"{strip_carriage_return('line_text')} AS record"
    )
    fields_expr = (
        f"transform({split_raw_fields('record')}, field -> {unquote_field('field')})"
    )
    split_df = records.selectExpr("*", evaluate_once(fields=fields_expr))
    validated_df = split_df.selectExpr("*", evaluate_once(reason=reason_expr))
    rejected_text_expr = "IF(reason IS NULL, NULL, line_text) AS line_text"
    with staged(
        validated_df.selectExpr(*LINE_COLUMNS, rejected_text_expr, "reason", "fields")
    ) as staged_df:
        yield staged_df


def select_accepted_lines(parsed_df: DataFrame, layout: int) -> DataFrame:
    """Cast a layout's accepted lines to its schema. `source_id`, `lat_text` and `lon_text` keep the raw strings."""
    schema = CRIME_LAYOUTS[layout].schema
    field_exprs = {name: _field_expr(index) for index, name in enumerate(schema.names)}
    return parsed_df.filter(f"reason IS NULL AND layout = {layout}").selectExpr(
        *LINE_COLUMNS,
        *[
            f"try_cast({field_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ],
        f"{_field_expr(0)} AS source_id",
        f"{field_exprs['lat']} AS lat_text",
        f"{field_exprs['lon']} AS lon_text",
    )


def stage_lines(lines: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted lines to one typed table per layout and rejected lines to a quarantine table.

    A redelivered file overwrites only its own partition. Returns the accepted lines of all deliveries, limited to
    the columns shared by both layouts, and the full quarantine table.
    """
    spark = lines.sparkSession
    with parsed_lines(lines) as parsed_df:
        file_keys = [
            row.file_key
            for row in lines.selectExpr(_FILE_KEY_EXPR).distinct().collect()
        ]
        tables = {
            f"layout_{layout}": select_accepted_lines(parsed_df, layout)
            for layout in CRIME_LAYOUTS
        }
        tables["quarantine"] = _select_rejected_lines(parsed_df)
        tables["without_id"] = parsed_df.filter(
            f"reason IS NULL AND {_field_expr(0)} IS NULL"
        ).select(*LINE_COLUMNS, "fields")

        def overwrite_partitions(name: str) -> DataFrame:
            df = tables[name].selectExpr("*", _FILE_KEY_EXPR)
            return Table(spark, f"{target}/{name}").replace(
                df, partition_by=["file_key"], only=file_keys
            )

        *accepted_dfs, quarantine_df, _ = run_concurrently(
            spark, [partial(overwrite_partitions, name) for name in tables]
        )
    return (
        union_all(
            df.selectExpr(*LINE_COLUMNS, "source_id", *_CONTENT_COLUMNS)
            for df in accepted_dfs
        ),
        quarantine_df,
    )


def stage_crime_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse the delivered crime lines into typed staging tables and return each line with an `accepted` flag."""
    with Sources(spark, source) as sources:
        accepted_df, rejected_df = stage_lines(
            sources.read(CRIME_LINES),
            resolve_output_folder(spark, target, "deliveries"),
        )
    accepted_details = accepted_df.selectExpr(
        *LINE_COLUMNS,
        "true AS accepted",
        "source_id",
        *_DESCRIPTION_COLUMNS,
        "lat_text AS lat",
        "lon_text AS lon",
    )
    return accepted_details.unionByName(
        rejected_df.selectExpr(*LINE_COLUMNS, "false AS accepted"),
        allowMissingColumns=True,
    )


def replace_staging_table(lines: DataFrame, layout: int, target: str) -> DataFrame:
    """Overwrite a layout's staging table with the lines that match its schema, and quarantine the rest.

    Each line's declared layout is ignored. Returns the `records` and `readable` counts per file. If a file has
    records but none is readable, nothing is written and `UnreadableFilesError` is raised with those counts as its
    `report`. Empty input is a no-op.
    """
    spark = lines.sparkSession
    with parsed_lines(
        lines.selectExpr("* EXCEPT (layout)", f"{layout} AS layout")
    ) as parsed_df:
        counts = parsed_df.groupBy("file_name").agg(
            *exprs("count(1) AS records", "count_if(reason IS NULL) AS readable")
        )
        report = checkpoint(
            lines.select("file_name")
            .distinct()
            .join(counts, "file_name", "left")
            .fillna(0)
        )
        if report.isEmpty():
            return report
        if unreadable_files := report.filter("records > 0 AND readable = 0").collect():
            raise UnreadableFilesError(
                CRIME_LAYOUTS[layout],
                [row.file_name for row in unreadable_files],
                report,
            )
        Table(spark, f"{target}/quarantine_{layout}").replace(
            _select_rejected_lines(parsed_df)
        )
        accepted_df = select_accepted_lines(parsed_df, layout).selectExpr(
            "*", _FILE_KEY_EXPR
        )
        Table(spark, f"{target}/layout_{layout}").replace(
            accepted_df, partition_by=["file_key"]
        )
    return report


def refuse_unreadable_files(
    spark: SparkSession, source: str, target: str | None = None, layout: int = 1
) -> DataFrame:
    """Overwrite a layout's staging table with the delivered files, failing if one has only unreadable records."""
    with Sources(spark, source) as sources:
        return replace_staging_table(
            sources.read(CRIME_LINES),
            layout,
            resolve_output_folder(spark, target, "deliveries"),
        )


class SourceRows:
    """A merge-on-read table of both layouts' raw rows: the `original` rows plus the latest `corrections`.

    A merge scans two columns of the large base table once and never rewrites it. Corrections are applied on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.original = Table(spark, f"{path}/rows")
        self.corrections = Table(spark, f"{path}/corrections")
        self._numbers: dict[str | None, KeySet] = {}

    def store(self, sources: Sources, labels: Sequence[str] = ()) -> DataFrame:
        """Overwrite the `original` table with the crime rows from the sources."""
        crimes_df = union_all(
            sources.read(layout).selectExpr(
                f"{layout_id} AS layout",
                f"{source_id(layout_id)} AS source_id",
                *_DESCRIPTION_COLUMNS,
                "string(lat) AS lat_text",
                "string(lon) AS lon_text",
            )
            for layout_id, layout in CRIME_LAYOUTS.items()
        )
        return self.original.replace(crimes_df, labels)

    def merge(self, changes: DataFrame) -> None:
        """Upsert the latest of the cumulative `changes` per layout and source ID, superseding all rows with that key."""
        changes_by_key = changes.filter("source_id IS NOT NULL").groupBy(
            *exprs("layout AS _layout", "source_id AS _number")
        )
        latest_df = checkpoint(
            changes_by_key.agg(
                *exprs(
                    f"max(struct(file_name, line_no, {', '.join(_CONTENT_COLUMNS)})) AS latest"
                )
            )
        )
        corrected_keys = KeySet(latest_df.select(*SOURCE_ID_JOIN_KEYS))
        flagged_df = corrected_keys.flag_candidates(
            self.original.read(), SOURCE_ID_JOIN_KEYS, "candidate"
        )
        existing_keys = (
            flagged_df.filter("candidate").select("layout", "source_id").distinct()
        )
        outcome_expr = "IF(source_id IS NULL, 'inserted', 'updated') AS outcome"
        joined_df = latest_df.join(
            existing_keys, *exprs("layout = _layout AND source_id = _number"), "left"
        )
        self.corrections.replace(
            joined_df.selectExpr(
                "_layout AS layout", "_number AS source_id", "latest.*", outcome_expr
            )
        )
        self._numbers = {self.corrections.version: corrected_keys}

    def corrected_numbers(self) -> KeySet:
        """Return the (`_layout`, `_number`) key of every correction, cached per version of the corrections table."""
        version = self.corrections.version
        if version not in self._numbers:
            keys_df = self.corrections.read(version).selectExpr(
                "layout AS _layout", "source_id AS _number"
            )
            self._numbers = {version: KeySet(keys_df)}
        return self._numbers[version]

    def read(self) -> DataFrame:
        """Return the rows with corrections applied. `outcome` marks each as `kept`, `updated` or `inserted`."""
        original_df = self.original.read().selectExpr("*", "'kept' AS outcome")
        if self.corrections.version is None:
            return original_df
        unchanged_df = self.corrected_numbers().remove_from(
            original_df, SOURCE_ID_JOIN_KEYS
        )
        return unchanged_df.unionByName(
            self.corrections.read().drop("file_name", "line_no")
        )

    def as_raw(self) -> dict[int, DataFrame]:
        """Return the current rows by layout, with the source columns needed to build the warehouse."""
        df = self.read().selectExpr(
            "*",
            "string(NULL) AS barrio",
            "string(NULL) AS uso_armas",
            "int(NULL) AS anio",
        )
        layout_1_columns = [
            "source_id AS id",
            *(f"try_cast({c}_text AS double) AS {c}" for c in ("lat", "lon")),
        ]
        layout_2_columns = [
            "source_id AS id_mapa",
            "lat_text AS lat",
            "lon_text AS lon",
        ]
        return {
            n: df.filter(f"layout = {n}").selectExpr("*", *columns)
            for n, columns in ((1, layout_1_columns), (2, layout_2_columns))
        }


def upsert_reissued_reports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert delivered corrections and new reports into the stored source rows, creating the base table if missing.

    All deliveries stay staged, so replaying one is idempotent and an older one never overrides a newer one.
    """
    target = resolve_output_folder(spark, target, "source_rows")
    source_rows = SourceRows(spark, target)
    with Sources(spark, source) as sources:
        _, (changes, _) = run_concurrently(
            spark,
            [
                lambda: source_rows.original.version or source_rows.store(sources),
                lambda: stage_lines(sources.read(CRIME_LINES), f"{target}/deliveries"),
            ],
        )
    source_rows.merge(changes)
    return source_rows.read().selectExpr(
        "layout", "source_id", *_DESCRIPTION_COLUMNS, "outcome"
    )


def _field_expr(index: int) -> str:
    return f"get(fields, {index})"


def _select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINE_COLUMNS, "line_text", "reason"
    )
