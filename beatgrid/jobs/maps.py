"""Serving tables for maps: heat-map tiles, a neighborhood grid index, boundary files and clustered reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import exprs
from beatgrid.functions.geometry import bounds, on_globe, shape_counts, shape_vertices
from beatgrid.functions.grid import CELL_KEYS, cell_columns
from beatgrid.functions.wkb import shape_from_wkb, shape_to_wkb
from beatgrid.operators.constraints import require_no_violations
from beatgrid.operators.containment import grid_cover
from beatgrid.operators.windows import WindowIndex, partition_by_z_order
from beatgrid.plans.hotspots import BLOCK_SCALE
from beatgrid.sources.csv import read_csv, write_csv
from beatgrid.sources.files import Folder
from beatgrid.sources.layouts import CRIME_LAYOUTS, TEXT, Layout, build_schema
from beatgrid.sources.scratch import checkpoint, resolve_output_folder
from beatgrid.sources.tables import Table
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.reports import REPORT_COLUMNS

BOUNDARY_LAYOUT = Layout(
    "boundaries", build_schema(wkb_hex=TEXT, neighborhood=TEXT), separator=";"
)

# Small row groups and pages let readers use Parquet statistics to skip most of a file for a small bounding box.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.row.count.limit": "2000",
}


def crime_grid_counts(
    spark: SparkSession,
    source: City | str,
    target: str | None = None,
    min_zoom: int = 6,
    max_zoom: int = 10,
) -> DataFrame:
    """Write yearly heat-map tiles partitioned by zoom level; level `z` has 2^z cells per degree.

    Reports are counted once at the highest zoom level, then rolled up to the lower levels.
    """
    points = RawCity.of(spark, source).reports().filter(on_globe())
    tiles = (
        points.groupBy(*exprs(*cell_columns(2**max_zoom)), "year")
        .count()
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *exprs(
                *[
                    f"shiftright({axis}, {max_zoom} - zoom) AS {axis}"
                    for axis in CELL_KEYS
                ]
            ),
            "year",
        )
        .agg(*exprs("sum(count) AS reports"))
    )
    return Table(spark, resolve_output_folder(spark, target, "tiles")).replace(
        tiles, partition_by=["zoom"]
    )


def neighborhood_grid_cover(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Write the block-scale grid cells that intersect each neighborhood, flagging those it fully contains."""
    cover = grid_cover(
        City.of(spark, source).neighborhoods(), "neighborhood", BLOCK_SCALE
    )
    return Table(spark, resolve_output_folder(spark, target, "grid_cover")).replace(
        cover
    )


def boundary_wkb_exchange(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Export the neighborhood boundaries as hex-encoded well-known binary (WKB) and verify the round trip.

    Each export is a new folder of CSV files under `target`.
    """
    shapes = City.of(spark, source).neighborhoods().select("neighborhood", "shape")
    export_folder = Folder(
        spark, resolve_output_folder(spark, target, "exchange")
    ).reserve(BOUNDARY_LAYOUT.name)
    write_csv(
        shapes.withColumn("wkb_hex", shape_to_wkb("shape")),
        export_folder.path,
        BOUNDARY_LAYOUT,
    )
    exported_df = read_csv(spark.read, export_folder.path, BOUNDARY_LAYOUT)
    decoded_df = checkpoint(
        exported_df.withColumn("decoded", shape_from_wkb("wkb_hex"))
    )
    mismatched_df = shapes.join(decoded_df, "neighborhood", "full").filter(
        "NOT shape <=> decoded"
    )
    require_no_violations(
        {"shapes changed by the exchange": mismatched_df.select("neighborhood")}
    )
    return decoded_df.selectExpr("neighborhood", "wkb_hex", *shape_counts("decoded"))


def crime_window_lookup(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Write the reports Z-ordered by location, then count the stored reports in each commune's bounding box."""
    city = RawCity.of(spark, source)
    bounding_boxes = city.communes().selectExpr(
        "commune", *bounds(shape_vertices("shape"))
    )
    index = WindowIndex(bounding_boxes)
    table = Table(spark, resolve_output_folder(spark, target, "reports_by_location"))
    input_bytes = sum(map(city.sources.size, CRIME_LAYOUTS.values()))
    stored_df = table.replace(
        partition_by_z_order(city.reports().selectExpr(*REPORT_COLUMNS), input_bytes),
        options=_SMALL_ROW_GROUP_OPTIONS,
    )
    reports_by_commune = index.join(stored_df).groupBy("commune")
    commune_stats = reports_by_commune.agg(
        *exprs(
            "count(1) AS reports", "min(fecha) AS first_date", "max(fecha) AS last_date"
        )
    )
    return (
        index.windows.select("commune")
        .join(commune_stats, "commune", "left")
        .fillna(0, ["reports"])
    )
