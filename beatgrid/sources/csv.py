"""Read and write the source CSV dialect: UTF-8 with a header, positional columns and quotes escaped by doubling.

A field is quoted only if it starts with a quote. An unquoted empty field is null and a quoted one is an empty string.
Whitespace is preserved, and blank lines are skipped. Readers add a `MALFORMED` column containing the raw text of
records that do not match their layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType

from beatgrid.frames import evaluate_once
from beatgrid.functions.text import (
    lenient_field_pattern,
    unquote_field,
    strip_carriage_return,
    split_raw_fields,
)
from beatgrid.functions.wkb import shape_from_wkb
from beatgrid.functions.wkt import shape_to_wkt
from beatgrid.sources.layouts import DATE, TEXT, Layout
from beatgrid.sources.records import (
    FILE_ID,
    read_fragments,
    reassemble_boundary_records,
)

MALFORMED = "_malformed"


class UnreadableFilesError(ValueError):
    """Raised when a file contains only malformed records, meaning it is misrouted or corrupt. Nothing is loaded."""

    def __init__(
        self, layout: Layout, files: Sequence[str], report: DataFrame | None = None
    ):
        super().__init__(f"no record fits {layout.name} in {', '.join(sorted(files))}")
        self.report = report


def read_csv(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], layout: Layout
) -> DataFrame:
    """Read CSV files in batch or streaming mode, splitting them across tasks by size."""
    fragments = read_fragments(reader, path, layout)
    return _parse_records(
        fragments.select("record")
        .union(reassemble_boundary_records(fragments, layout).select("record"))
        .dropna(),
        layout,
    )


def stage_csv(
    spark: SparkSession, files: list[str], layout: Layout, staging_path: str
) -> DataFrame:
    """Scan CSV files once, stage them as Parquet in a new folder and return the staged rows.

    Raises `UnreadableFilesError` if any file contains only malformed records.
    """
    parsed_df = _parse_records(read_fragments(spark.read, files, layout), layout)
    parsed_df.write.parquet(f"{staging_path}/inner")
    inner_df = spark.read.schema(parsed_df.schema).parquet(f"{staging_path}/inner")
    _parse_records(reassemble_boundary_records(inner_df, layout), layout).write.parquet(
        f"{staging_path}/edges"
    )
    staged_df = (
        spark.read.schema(parsed_df.schema)
        .parquet(f"{staging_path}/inner", f"{staging_path}/edges")
        .filter("edge.split IS NULL")
    )
    file_status_df = staged_df.groupBy("file").agg(
        F.expr(f"bool_or({MALFORMED} IS NULL) AS readable")
    )
    if unreadable_ids := [
        row.file for row in file_status_df.filter("NOT readable").collect()
    ]:
        paths_df = (
            spark.read.text(files)
            .filter(F.expr(FILE_ID).isin(unreadable_ids))
            .select("_metadata.file_path")
        )
        raise UnreadableFilesError(
            layout, [row.file_path for row in paths_df.distinct().collect()]
        )
    return staged_df.drop("file", "edge")


def write_csv(
    df: DataFrame, path: str, layout: Layout, rows_per_file: int = 1_000_000
) -> None:
    """Write a DataFrame to a new folder as CSV in the source's layout, so that it round-trips unchanged."""
    columns = [
        f"concat({name}, '.0') AS {name}" if name in layout.fractional_ids else name
        for name in layout.columns
    ]
    (
        df.selectExpr(*columns)
        .write.options(
            header=True, sep=layout.separator, escape='"', dateFormat=layout.date_format
        )
        .options(lineSep=layout.line_end, maxRecordsPerFile=rows_per_file)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def _parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Parse `record` into typed columns. In CRLF files, line breaks within fields are normalized to LF."""
    record_expr = rf"IF(endswith(record, '\r'), replace({strip_carriage_return('record')}, '\r\n', '\n'), record)"
    fields_expr = split_raw_fields(
        "record", layout.separator, lenient_field_pattern(layout.separator)
    )
    passthrough_cols = [name for name in records.columns if name != "record"]
    non_blank_df = records.selectExpr(
        *passthrough_cols, evaluate_once(record=record_expr)
    ).filter("NOT record <=> ''")
    fields_df = non_blank_df.selectExpr(
        "*", evaluate_once(fields=fields_expr)
    ).selectExpr(
        "*",
        *[
            f"{unquote_field(f'get(fields, {index})')} AS {name}"
            for index, name in enumerate(layout.columns)
        ],
    )
    column_exprs = {
        field.name: _cast_expr(field.name, field.dataType, layout)
        for field in layout.schema
    }
    cast_checks = [
        f"({name} IS NULL OR {expr} IS NOT NULL)"
        for name, expr in column_exprs.items()
        if expr != name
    ]
    if layout.binary_shapes and "multipolygon" in column_exprs:
        fields_df, column_exprs["multipolygon"] = fields_df.withColumn(
            "shape", shape_from_wkb("multipolygon")
        ), shape_to_wkt("shape")
    malformed_expr = f"IF({' AND '.join([f'size(fields) = {len(column_exprs)}', *cast_checks])}, NULL, record) AS {MALFORMED}"
    return fields_df.selectExpr(
        *passthrough_cols,
        *[f"{expr} AS {name}" for name, expr in column_exprs.items()],
        malformed_expr,
    )


def _cast_expr(name: str, data_type: DataType, layout: Layout) -> str:
    if name in layout.fractional_ids:
        return rf"try_cast(regexp_replace({name}, r'\.0*\z', '') AS bigint)"
    if data_type == DATE:
        return f'try_to_date({name}, "{layout.date_format}")'
    return (
        name if data_type == TEXT else f"try_cast({name} AS {data_type.simpleString()})"
    )
