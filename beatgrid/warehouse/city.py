"""Data access for analyses: a city's dimensions and facts, read from raw tables or a stored warehouse.

Each `City` builds an index at most once, so analyses given the same instance reuse it.
A city that reads CSV stages the parsed data in the shared folder until it is closed, so prefer a `with` block.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatgrid.concurrency import once, run_concurrently
from beatgrid.frames import exprs, repartition_per_core, union_all
from beatgrid.operators.containment import ZoneIndex
from beatgrid.operators.nearest import NearestIndex
from beatgrid.operators.proximity import BufferIndex, BufferUnionIndex
from beatgrid.sources import layouts
from beatgrid.sources.catalog import Sources
from beatgrid.warehouse import dimensions, facts, mart, places, reports
from beatgrid.warehouse.store import Warehouse

SpatialIndex = ZoneIndex | BufferIndex | BufferUnionIndex | NearestIndex


class City(ABC):
    """Base class that exposes a city's star schema as DataFrames."""

    spark: SparkSession

    @staticmethod
    def of(spark: SparkSession, source: City | str) -> City:
        """Return `source` if it is already a `City`, or open it as a warehouse or a folder of raw tables."""
        if isinstance(source, City):
            return source
        warehouse = Warehouse(spark, source)
        return (
            StoredCity(warehouse)
            if warehouse.has("neighborhoods")
            else RawCity(Sources(spark, source))
        )

    def __enter__(self) -> City:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete staged data. Any results that depend on it must be materialized first."""

    def count_facts(
        self, name: str, *keys: str, index: SpatialIndex | None = None, **sums: str
    ) -> DataFrame:
        """Count facts as `name` and compute any `sums`, grouped by `keys` (expressions on time or `index` columns)."""
        df = index.join(self.facts()) if index else self.facts()
        sum_exprs = [f"sum({expr}) AS {alias}" for alias, expr in sums.items()]
        return df.groupBy(*exprs(*keys)).agg(*exprs(f"count(1) AS {name}", *sum_exprs))

    def detail_counts(self) -> DataFrame:
        """Recompute `crimes_count` per neighborhood and year from the facts."""
        return self.count_facts("crimes_count", *mart.MART_KEY, index=self.zones())

    @abstractmethod
    def communes(self) -> DataFrame:
        """Return each `commune` with its declared `perimeter` and `area`, and its `shape`."""

    @abstractmethod
    def neighborhoods(self) -> DataFrame:
        """Return each `neighborhood` with its `commune`, declared `perimeter` and `area`, and its `shape`."""

    @abstractmethod
    def subway_stations(self) -> DataFrame:
        """Return subway stations with `source_id`, `station`, `line`, `x`, `y` and the containing `neighborhood`."""

    @abstractmethod
    def police_stations(self) -> DataFrame:
        """Return police stations with `name`, the declared `neighborhood`, `x` and `y`."""

    @abstractmethod
    def schools(self) -> DataFrame:
        """Return schools with `cue`, `name`, the declared `neighborhood`, `x`, `y`, a `linked` flag and `path_id`."""

    @abstractmethod
    def facts(self) -> DataFrame:
        """Return the facts, with at least `x`, `y`, `fecha`, `hour` and `year`."""

    @abstractmethod
    def classified_facts(self) -> DataFrame:
        """Return the facts, including their `type` and `subtype`."""

    @abstractmethod
    def has_subtypes(self) -> bool:
        """Return whether the subtype dimension has any rows."""

    @abstractmethod
    def statistics(self) -> DataFrame:
        """Return all rows of the density mart."""

    @abstractmethod
    def yearly_densities(self) -> DataFrame:
        """Return the detail rows of the density mart."""

    @abstractmethod
    def zones(self) -> ZoneIndex:
        """Return the spatial index that maps points to their containing `neighborhood`."""


class RawCity(City):
    """A city that derives its star schema from raw tables on demand and also exposes the underlying reports."""

    def __init__(self, sources: Sources):
        self.spark, self.sources = sources.spark, sources

    @staticmethod
    def of(spark: SparkSession, source: City | str) -> RawCity:
        """Return `source` if it is already a `RawCity`, or open it as a folder of raw tables."""
        city = City.of(spark, source)
        if not isinstance(city, RawCity):
            raise ValueError(
                "this job reads the raw tables, which a warehouse does not keep"
            )
        return city

    def close(self) -> None:
        self.sources.close()

    def count_facts(
        self, name: str, *keys: str, index: SpatialIndex | None = None, **sums: str
    ) -> DataFrame:
        """Count facts in a single scan, also grouping all cleaned rows by classification to find shared subtypes."""
        df = union_all(
            reports.as_reports(raw.filter(reports.passes_cleaning(layout)), layout)
            for layout, raw in self.raw_crimes().items()
        )
        predicate = f"usable AND {index.matched}" if index else "usable"
        df = index.join(df, keep_outside=True) if index else df
        partial_sums = [
            f"sum({expr}) FILTER (WHERE {predicate}) AS {alias}"
            for alias, expr in sums.items()
        ]
        counts = df.groupBy(*exprs(*keys), "type", "subtype").agg(
            *exprs(f"count_if({predicate}) AS reports", *partial_sums)
        )
        parent_type_count = "IF(subtype IS NULL, 0, size(collect_set(type) OVER (PARTITION BY subtype)))"
        weighted = counts.selectExpr(
            "*", f"greatest({parent_type_count}, 1) AS facts_each"
        ).filter("reports > 0")
        totals = [
            f"sum(reports * facts_each) AS {name}",
            *(f"sum({alias} * facts_each) AS {alias}" for alias in sums),
        ]
        return weighted.groupBy(*counts.columns[: len(keys)]).agg(*exprs(*totals))

    @once
    def raw_crimes(self) -> dict[int, DataFrame]:
        """Read the raw crime rows, keyed by layout."""
        read_tasks = [
            partial(self.sources.read, layout)
            for layout in layouts.CRIME_LAYOUTS.values()
        ]
        return dict(
            zip(layouts.CRIME_LAYOUTS, run_concurrently(self.spark, read_tasks))
        )

    @once
    def reports(self) -> DataFrame:
        """Return the valid reports."""
        return reports.conform_reports(self.raw_crimes())

    def classifications(self) -> DataFrame:
        """Return the distinct (`type`, `subtype`) pairs in the cleaned rows."""
        return dimensions.classifications(reports.clean(self.raw_crimes()))

    @once
    def classifier(self) -> facts.Classifier:
        """Return the classifier that converts this city's reports to facts."""
        return facts.Classifier(dimensions.filter_subtype_pairs(self.classifications()))

    def communes(self) -> DataFrame:
        return places.communes(self.sources.read(layouts.COMMUNES))

    @once
    def neighborhoods(self) -> DataFrame:
        return places.neighborhoods(self.sources.read(layouts.NEIGHBORHOODS))

    @once
    def zones(self) -> ZoneIndex:
        raw = repartition_per_core(
            self.sources.read(layouts.NEIGHBORHOODS), "neighborhood"
        )
        return ZoneIndex(places.neighborhoods(raw), "neighborhood")

    def subway_stations(self) -> DataFrame:
        zones = self.zones()
        return places.subway_stations(self.sources.read(layouts.SUBWAY_STATIONS), zones)

    @once
    def police_stations(self) -> DataFrame:
        raw = self.sources.read(layouts.POLICE_STATIONS)
        return places.police_stations(
            places.screen_police_stations(raw, self.neighborhoods())
        )

    @once
    def schools(self) -> DataFrame:
        raw = self.sources.read(layouts.SCHOOL_PATHS)
        is_linked = "cue IS NOT NULL AND name IS NOT NULL"
        return places.listed_schools(
            places.screen_school_paths(raw, self.neighborhoods())
        ).selectExpr(
            "* EXCEPT (path_id)",
            f"{is_linked} AS linked",
            f"IF({is_linked}, path_id, NULL) AS path_id",
        )

    def facts(self) -> DataFrame:
        return self.classified_facts()

    @once
    def classified_facts(self) -> DataFrame:
        return self.classifier().facts(self.reports())

    def has_subtypes(self) -> bool:
        return self.classifier().has_subtypes

    def statistics(self) -> DataFrame:
        return mart.crime_statistics(self.detail_counts(), self.neighborhoods())

    def yearly_densities(self) -> DataFrame:
        return mart.with_densities(self.detail_counts(), self.neighborhoods())


class StoredCity(City):
    """A city backed by stored warehouse tables, including the density mart."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse

    def communes(self) -> DataFrame:
        return self.warehouse.read("communes")

    def neighborhoods(self) -> DataFrame:
        return self.warehouse.read("neighborhoods")

    @once
    def zones(self) -> ZoneIndex:
        return ZoneIndex(
            repartition_per_core(self.neighborhoods(), "neighborhood"), "neighborhood"
        )

    def subway_stations(self) -> DataFrame:
        return self.warehouse.read("subway_stations")

    def police_stations(self) -> DataFrame:
        return self.warehouse.read("police_stations")

    def schools(self) -> DataFrame:
        return places.schools_with_links(
            self.warehouse.read_for("schools", "paths"), self.warehouse.read("paths")
        )

    @once
    def facts(self) -> DataFrame:
        return facts.with_dates(self.warehouse.read("crimes"))

    @once
    def classified_facts(self) -> DataFrame:
        types, subtypes = (
            self.warehouse.read_for(name, "crimes")
            for name in ("crime_type", "crime_subtype")
        )
        return facts.with_descriptions(self.facts(), types, subtypes)

    def has_subtypes(self) -> bool:
        return not self.warehouse.read("crime_subtype").isEmpty()

    def statistics(self) -> DataFrame:
        return self.warehouse.read("crime_statistics")

    def yearly_densities(self) -> DataFrame:
        return self.statistics().filter("neighborhood IS NOT NULL AND year IS NOT NULL")
