"""The geographic dimensions: communes, neighborhoods, stations, schools and the paths that link schools.

The `screen_` functions validate raw rows and add a reject `reason` column, which is null for valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.functions.geometry import point_columns
from beatgrid.functions.wkt import shape_from_wkt
from beatgrid.operators.constraints import flag_duplicates, flag_orphans
from beatgrid.operators.containment import ZoneIndex

# Buffer radius for each site type, in degrees: about 100 m, 500 m and 100 m.
SUBWAY_RADIUS = 0.001
POLICE_RADIUS = 0.005
SCHOOL_RADIUS = 0.001


def communes(raw: DataFrame) -> DataFrame:
    """Return communes with their WKT boundaries parsed into the `shape` column."""
    return raw.selectExpr(
        "commune", "perimeter", "area", f"{shape_from_wkt('multipolygon')} AS shape"
    )


def neighborhoods(raw: DataFrame) -> DataFrame:
    """Return neighborhoods with their WKT boundaries parsed into the `shape` column."""
    return raw.selectExpr(
        "neighborhood",
        "commune",
        "perimeter",
        "area",
        f"{shape_from_wkt('multipolygon')} AS shape",
    )


def subway_stations(raw: DataFrame, zones: ZoneIndex) -> DataFrame:
    """Return one row per station and containing neighborhood, dropping stations outside every neighborhood."""
    station_points = raw.selectExpr(
        "id AS source_id", "station", "line", *point_columns()
    ).filter("x IS NOT NULL")
    return zones.join(station_points)


def screen_police_stations(raw: DataFrame, known_neighborhoods: DataFrame) -> DataFrame:
    """Flag stations with a missing or duplicate name, or an unknown neighborhood. A null neighborhood is allowed."""
    flagged = flag_duplicates(raw, ["nombre"], "_repeated")
    return flag_orphans(
        flagged, "barrio", known_neighborhoods, "neighborhood", "_orphan"
    ).selectExpr(
        "* EXCEPT (_repeated, _orphan)",
        """CASE
            WHEN nombre IS NULL THEN 'missing_name'
            WHEN _repeated THEN 'repeated_name'
            WHEN _orphan THEN 'unknown_neighborhood'
        END AS reason""",
    )


def police_stations(validated: DataFrame) -> DataFrame:
    """Return the valid stations, each assigned to its declared neighborhood regardless of its coordinates."""
    return validated.filter("reason IS NULL").selectExpr(
        "nombre AS name", "barrio AS neighborhood", *point_columns()
    )


def screen_school_paths(raw: DataFrame, known_neighborhoods: DataFrame) -> DataFrame:
    """Flag rows with a duplicate (building code, name) key or an unknown neighborhood."""
    flagged = flag_duplicates(raw, ["cue", "school_name"], "_repeated")
    return flag_orphans(
        flagged, "barrio", known_neighborhoods, "neighborhood", "_orphan"
    ).selectExpr(
        "* EXCEPT (_repeated, _orphan)",
        "CASE WHEN _repeated THEN 'repeated_school' WHEN _orphan THEN 'unknown_neighborhood' END AS reason",
    )


def listed_schools(validated: DataFrame) -> DataFrame:
    """Return the valid schools, each with its source `path_id`."""
    return validated.filter("reason IS NULL").selectExpr(
        "cue",
        "school_name AS name",
        "barrio AS neighborhood",
        *point_columns(),
        "path_id",
    )


def build_path_links(source_schools: DataFrame, schools: DataFrame) -> DataFrame:
    """Build one path link per source school, joining on code and name. `school_id` is null if either key is null."""
    school_ids = schools.select("cue", "name", "school_id")
    return source_schools.join(school_ids, ["cue", "name"], "left").select(
        "path_id", "school_id"
    )


def schools_with_links(schools: DataFrame, paths: DataFrame) -> DataFrame:
    """Left join stored schools to their path links, adding a `linked` flag and `path_id`."""
    links = paths.selectExpr("school_id", "true AS linked", "path_id")
    return schools.join(links, "school_id", "left").selectExpr(
        *schools.columns, "linked IS NOT NULL AS linked", "path_id"
    )
