"""Load the warehouse tables from the sources.

Every table is labelled with its lineage: the source files and upstream table versions it was built from. A load
skips tables whose labels are current, so an interrupted run resumes and changed files are picked up.
Rejected rows go to `quarantine/SOURCE` with a reason. A primary key violation, or a file with no readable
records, fails the load before the affected table is replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.concurrency import once, run_concurrently
from beatgrid.functions.geometry import point_columns
from beatgrid.operators.constraints import (
    find_duplicate_keys,
    flag_orphans,
    require_no_violations,
)
from beatgrid.operators.keys import add_row_numbers
from beatgrid.sources.catalog import Sources
from beatgrid.sources.csv import MALFORMED
from beatgrid.sources.files import digest
from beatgrid.sources.layouts import (
    COMMUNES,
    CRIME_LAYOUTS,
    NEIGHBORHOODS,
    POLICE_STATIONS,
    SCHOOL_PATHS,
    SUBWAY_STATIONS,
    Layout,
)
from beatgrid.sources.scratch import checkpoint, resolve_output_folder
from beatgrid.warehouse import dimensions, mart, places
from beatgrid.warehouse.city import RawCity, StoredCity
from beatgrid.warehouse.facts import audit_facts, build_fact_rows
from beatgrid.warehouse.reports import LOADED, fate
from beatgrid.warehouse.store import Warehouse

_CRIME_SOURCES = list(CRIME_LAYOUTS.values())


class WarehouseLoad:
    """A single load run. Each table method refreshes the table and its dependencies, then returns the table.

    A new `run_id` invalidates all tables. `match_type` also joins subtypes on their type, so that subtype names
    shared across types do not duplicate facts.
    """

    MATCHES_TYPE = "subtypes match by type too"

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        run_id: str = "",
        match_type: bool = False,
    ):
        self.spark = sources.spark
        self.sources = sources
        self.warehouse = warehouse
        self._run_id = run_id
        self._match_type = match_type
        self._raw = RawCity(sources)
        self.stored = StoredCity(warehouse)

    def tables(self, names: Sequence[str]) -> list[DataFrame]:
        """Load the named tables, concurrently where their dependencies allow."""
        return run_concurrently(self.spark, [getattr(self, name) for name in names])

    @once
    def communes(self) -> DataFrame:
        """Load the communes with their boundaries."""
        quarantine_task = self._lost(COMMUNES)
        audit = _make_uniqueness_check("commune")
        return self._store(
            "communes", [COMMUNES], self._raw.communes, quarantine_task, audit=audit
        )

    @once
    def neighborhoods(self) -> DataFrame:
        """Load the neighborhoods with their boundaries."""
        quarantine_task = self._lost(NEIGHBORHOODS)
        audit = _make_uniqueness_check("neighborhood")
        return self._store(
            "neighborhoods",
            [NEIGHBORHOODS],
            self._raw.neighborhoods,
            quarantine_task,
            audit=audit,
        )

    def checked_neighborhoods(self) -> DataFrame:
        """Return all neighborhoods. Those with an unknown commune are flagged `orphan` and listed in `warnings`."""
        communes, neighborhoods = self.tables(["communes", "neighborhoods"])
        flagged_df = flag_orphans(
            neighborhoods, "commune", communes, "commune", "orphan"
        )
        orphans_df = flagged_df.filter("orphan").select("neighborhood", "commune")
        self._store(
            "warnings/unknown_communes",
            ["communes", "neighborhoods"],
            lambda: orphans_df,
        )
        return flagged_df

    @once
    def subway_stations(self) -> DataFrame:
        """Load the subway stations located in a neighborhood and assign surrogate keys."""
        self.neighborhoods()

        def build_rows() -> DataFrame:
            zones = self.stored.zones()
            raw = self.sources.read(SUBWAY_STATIONS)
            _make_uniqueness_check("id")(raw)
            return add_row_numbers(
                places.subway_stations(raw, zones), ["source_id", "neighborhood"], "id"
            )

        def validate(raw: DataFrame) -> DataFrame:
            return self.stored.zones().outside(
                raw.selectExpr("*", *point_columns(), "'in_no_neighborhood' AS reason")
            )

        quarantine_task = self._lost(SUBWAY_STATIONS, validate, ["neighborhoods"])
        return self._store(
            "subway_stations",
            [SUBWAY_STATIONS, "neighborhoods"],
            build_rows,
            quarantine_task,
        )

    @once
    def police_stations(self) -> DataFrame:
        """Load the police stations that have a unique name and do not reference an unknown neighborhood."""
        validate = partial(
            places.screen_police_stations, known_neighborhoods=self.neighborhoods()
        )

        def build_rows() -> DataFrame:
            raw = self.sources.read(POLICE_STATIONS)
            _make_uniqueness_check("id")(raw)
            return places.police_stations(validate(raw))

        quarantine_task = self._lost(POLICE_STATIONS, validate, ["neighborhoods"])
        return self._store(
            "police_stations",
            [POLICE_STATIONS, "neighborhoods"],
            build_rows,
            quarantine_task,
        )

    @once
    def datetime(self) -> DataFrame:
        """Load the calendar dimension, which is generated rather than read from a source."""
        return self._store(
            "datetime", [], lambda: dimensions.build_calendar(self.spark)
        )

    @once
    def crime_type(self) -> DataFrame:
        """Load the crime type dimension from all cleaned rows."""
        return self._store(
            "crime_type",
            _CRIME_SOURCES,
            lambda: dimensions.build_crime_types(self._classifications()),
        )

    @once
    def crime_subtype(self) -> DataFrame:
        """Load the crime subtype dimension from all cleaned rows."""
        types = self.crime_type()

        def build_rows() -> DataFrame:
            return dimensions.build_crime_subtypes(self._classifications(), types).drop(
                "type"
            )

        return self._store("crime_subtype", ["crime_type"], build_rows)

    @once
    def crimes(self) -> DataFrame:
        """Load the fact table, partitioned by year. Keys are audited before the new version is published."""
        hours, types, subtypes = self.tables(
            ["datetime", "crime_type", "crime_subtype"]
        )
        return self._store(
            "crimes",
            [*_CRIME_SOURCES, "datetime", "crime_type", "crime_subtype"],
            lambda: build_fact_rows(
                self._raw.reports(), types, subtypes, self._match_type
            ),
            *[
                self._lost(layout, partial(_add_crime_rejection_reason, layout_id))
                for layout_id, layout in CRIME_LAYOUTS.items()
            ],
            partition_by=["year"],
            audit=partial(audit_facts, hours=hours, types=types, subtypes=subtypes),
        )

    @once
    def schools(self) -> DataFrame:
        """Load the valid schools and assign surrogate keys."""
        validate = partial(
            places.screen_school_paths, known_neighborhoods=self.neighborhoods()
        )

        def build_rows() -> DataFrame:
            schools = self._listed_schools().drop("path_id")
            return add_row_numbers(schools, schools.columns, "school_id")

        quarantine_task = self._lost(SCHOOL_PATHS, validate, ["neighborhoods"])
        return self._store(
            "schools",
            [SCHOOL_PATHS, "neighborhoods"],
            build_rows,
            quarantine_task,
            audit=_make_uniqueness_check("cue", "name"),
        )

    @once
    def paths(self) -> DataFrame:
        """Load the path-to-school links."""
        # Schools passed the uniqueness check on (cue, name), so each link joins to at most one school.
        schools = self.schools()
        return self._store(
            "paths",
            ["schools"],
            lambda: places.build_path_links(self._listed_schools(), schools),
        )

    @once
    def crime_statistics(self) -> DataFrame:
        """Refresh the crime density mart."""
        self.tables(["neighborhoods", "crimes"])
        return refresh_mart(self.stored, self._run_id)

    @once
    def _classifications(self) -> DataFrame:
        return checkpoint(self._raw.classifications())

    def _listed_schools(self) -> DataFrame:
        return places.listed_schools(
            places.screen_school_paths(
                self.sources.read(SCHOOL_PATHS), self.neighborhoods()
            )
        )

    def _store(
        self,
        name: str,
        inputs: Sequence[Layout | str],
        build_rows: Callable[[], DataFrame],
        *extra_tasks: Callable,
        **settings,
    ) -> DataFrame:
        """Refresh a table from its sources and upstream tables, running `extra_tasks` concurrently."""
        labels = [
            digest(self._run_id),
            *map(self._state_of, inputs),
            *[self.MATCHES_TYPE] * self._match_type,
        ]
        refresh_task = partial(
            self.warehouse.table(name).refresh, labels, build_rows, **settings
        )
        return run_concurrently(self.spark, [refresh_task, *extra_tasks])[0]

    def _state_of(self, source_or_table: Layout | str) -> str:
        if isinstance(source_or_table, Layout):
            return self.sources.fingerprint(source_or_table)
        return self.warehouse.pin(source_or_table)

    def _lost(
        self,
        layout: Layout,
        validate: Callable[[DataFrame], DataFrame] | None = None,
        upstream_tables: Sequence[str] = (),
    ) -> Callable[[], DataFrame]:
        """Return a task that quarantines a source's malformed records and rows given a `reason` by `validate`."""

        def build_rows() -> DataFrame:
            malformed_df = self.sources.read_all(layout).filter(
                f"{MALFORMED} IS NOT NULL"
            )
            quarantine_df = malformed_df.selectExpr(
                "'malformed' AS reason", f"{MALFORMED} AS record"
            )
            if validate:
                rejected_df = validate(self.sources.read(layout)).filter(
                    "reason IS NOT NULL"
                )
                quarantine_df = quarantine_df.union(
                    rejected_df.selectExpr(
                        "reason", f"to_json(struct({', '.join(layout.columns)}))"
                    )
                )
            return quarantine_df

        return lambda: self._store(
            f"quarantine/{layout.name}", [layout, *upstream_tables], build_rows
        )


@contextmanager
def loading(
    spark: SparkSession,
    source: str,
    target: str | None,
    layouts: Iterable[Layout] = (),
    **settings,
) -> Iterator[WarehouseLoad]:
    """Yield a `WarehouseLoad` and drop its staging tables on exit, even after an error."""
    with Sources(spark, source, layouts) as sources:
        yield WarehouseLoad(
            sources,
            Warehouse(spark, resolve_output_folder(spark, target, "warehouse")),
            **settings,
        )


def refresh_mart(city: StoredCity, run_id: str = "") -> DataFrame:
    """Refresh the density mart, recomputing only years with changed facts unless the neighborhoods have changed."""
    warehouse = city.warehouse
    labels = [digest(run_id), warehouse.pin("crimes"), warehouse.pin("neighborhoods")]

    def build_rows() -> DataFrame:
        input_versions = warehouse.pins("crime_statistics")
        if (
            input_versions.get("neighborhoods")
            == warehouse.table("neighborhoods").version
        ):
            is_stale = F.col("year").isin(
                *map(
                    int,
                    warehouse.table("crimes").changed_since(input_versions["crimes"]),
                )
            )
            recomputed_df = mart.detail_counts(
                city.zones(), city.facts().filter(is_stale)
            )
            detail_counts = recomputed_df.unionByName(
                city.yearly_densities().filter(~is_stale).select(*recomputed_df.columns)
            )
        else:
            detail_counts = city.detail_counts()
        return mart.crime_statistics(detail_counts, city.neighborhoods())

    return warehouse.table("crime_statistics").refresh(labels, build_rows)


def _add_crime_rejection_reason(layout: int, raw: DataFrame) -> DataFrame:
    return raw.selectExpr("*", f"nullif({fate(layout)}, '{LOADED}') AS reason")


def _make_uniqueness_check(*keys: str) -> Callable[[DataFrame], None]:
    """Return a primary key check for one column, or a composite uniqueness check that skips keys containing nulls."""
    return lambda df: require_no_violations(
        {
            f"bad key {', '.join(keys)}": find_duplicate_keys(
                df, keys, primary=len(keys) == 1
            )
        }
    )
