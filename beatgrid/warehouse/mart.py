"""The data mart of crime counts and densities per neighborhood and year.

It contains detail rows, a subtotal per neighborhood (null year), and a citywide subtotal per year (null
neighborhood). There is no grand total, and groups with no crimes are omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.frames import exprs
from beatgrid.functions.geometry import SQUARE_METERS_PER_SQUARE_KM, double
from beatgrid.operators.containment import ZoneIndex
from beatgrid.operators.lookup import Lookup

MART_KEY = ["neighborhood", "year"]
GROUPING_SETS = [MART_KEY, ["neighborhood"], ["year"]]


def detail_counts(zones: ZoneIndex, facts: DataFrame) -> DataFrame:
    """Compute `crimes_count` per containing neighborhood and year."""
    return zones.join(facts).groupBy(*MART_KEY).agg(*exprs("count(1) AS crimes_count"))


def with_subtotals(details: DataFrame) -> DataFrame:
    """Add neighborhood and year subtotals. Rolling up counts, not facts, keeps the grouping sets expansion small."""
    return details.groupingSets(GROUPING_SETS, *MART_KEY).agg(
        *exprs("sum(crimes_count) AS crimes_count")
    )


def with_densities(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """Add densities by dividing counts by neighborhood `area`. Densities are null if the area is null or 0."""
    zone_areas = areas.selectExpr("neighborhood AS _zone", "area AS _area")
    return counts.join(zone_areas, *exprs("neighborhood <=> _zone"), "left").selectExpr(
        "* EXCEPT (_zone, _area)",
        f"try_divide(crimes_count, _area) * {double(SQUARE_METERS_PER_SQUARE_KM)} AS crimes_per_square_km",
        "try_divide(crimes_count, _area) AS crimes_per_square_meter",
    )


def areas_with_city_total(neighborhoods: DataFrame) -> DataFrame:
    """Return the declared areas plus a city total (null neighborhood) that includes neighborhoods with no crimes."""
    return neighborhoods.select("neighborhood", "area").union(
        neighborhoods.selectExpr("string(NULL)", "sum(area)")
    )


def crime_statistics(details: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Build the full mart from its detail counts."""
    return with_densities(with_subtotals(details), areas_with_city_total(neighborhoods))


class BaselineDensities:
    """A lookup of the mart's detail rows, used as the baseline for crime density around sites."""

    def __init__(self, details: DataFrame):
        self._rows = Lookup(
            details.selectExpr(
                "neighborhood AS _zone",
                "year AS _year",
                "crimes_per_square_meter AS _usual",
            )
        )

    def gaps(self, site_densities: DataFrame) -> DataFrame:
        """Add `difference`: the neighborhood's density minus the site's, so a positive value means the site is safer.

        Years in which the neighborhood has no crimes are dropped.
        """
        with_baseline = self._rows.join(
            site_densities, {"_zone": "neighborhood", "_year": "year"}
        )
        return with_baseline.selectExpr(
            "* EXCEPT (_usual)", "_usual - crimes_per_square_meter AS difference"
        )
