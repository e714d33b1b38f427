"""Incrementally apply new deliveries to a stored warehouse without rebuilding it.

Every step is computed from all deliveries so far and from the dimension versions that the stored facts reference. A
refresh is therefore safe to rerun after a failure at any point, and does not depend on how deliveries are ordered or
batched. A rebuild uses only the original sources; deliveries stay staged, and the next refresh reapplies them all.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.concurrency import run_concurrently
from beatgrid.frames import exprs, union_all
from beatgrid.jobs.deliveries import SOURCE_ID_JOIN_KEYS, SourceRows, stage_lines
from beatgrid.jobs.loading import WarehouseLoad, loading, refresh_mart
from beatgrid.operators.keys import add_row_numbers
from beatgrid.operators.lookup import KeySet, Lookup
from beatgrid.sources.catalog import Sources
from beatgrid.sources.layouts import CRIME_LAYOUTS, CRIME_LINES, Layout
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure
from beatgrid.warehouse import dimensions, reports
from beatgrid.warehouse.city import StoredCity
from beatgrid.warehouse.facts import audit_facts, build_fact_rows
from beatgrid.warehouse.mart import MART_KEY
from beatgrid.warehouse.store import Warehouse

_FACT_STRUCT = "struct(layout, source_id, x, y, date_key, type_key, subtype_key, year)"
_REFRESHED = "refreshed"
_MAX_COPIES_PER_ROW = 10_000


def warehouse_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str = "",
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Apply new and corrected reports to the stored dimensions, facts and mart, and count facts before and after.

    `delivery` is a directory containing `raw_crime_lines` and defaults to `source`. The source is required to load an
    empty warehouse, and for the first refresh after a rebuild, which snapshots its crime rows.
    """
    with loading(spark, source, target, layouts) as load, Sources(
        spark, delivery or source
    ) as delivery_sources:
        warehouse = load.warehouse
        rows = SourceRows(spark, f"{warehouse.path}/source_rows")
        stage_delivery = partial(
            stage_lines,
            delivery_sources.read(CRIME_LINES),
            f"{warehouse.path}/deliveries",
        )
        _, (changes, _) = run_concurrently(
            spark, [partial(_sync_source_rows, load, rows), stage_delivery]
        )
    zones = StoredCity(warehouse).zones()

    def count_facts(count_column: str) -> DataFrame:
        facts_with_zones = zones.join(
            StoredCity(warehouse).classified_facts(), keep_outside=True
        )
        return checkpoint(
            facts_with_zones.groupBy(*MART_KEY, "type").agg(
                F.count("*").alias(count_column)
            )
        )

    before, _ = run_concurrently(
        spark, [partial(count_facts, "facts_before"), partial(rows.merge, changes)]
    )
    _update_facts(warehouse, rows, *_update_dimensions(warehouse, rows))
    update_mart = partial(refresh_mart, StoredCity(warehouse))
    after, mart = run_concurrently(
        spark, [partial(count_facts, "facts_after"), update_mart]
    )
    grouped = before.unionByName(after, allowMissingColumns=True).groupBy(
        *MART_KEY, "type"
    )
    counts = grouped.agg(
        *exprs(
            *[
                f"coalesce(sum({name}), 0) AS {name}"
                for name in ("facts_before", "facts_after")
            ]
        )
    )
    return counts.join(
        mart.selectExpr(*MART_KEY, "crimes_count AS mart_count"), MART_KEY, "left"
    )


def _sync_source_rows(load: WarehouseLoad, rows: SourceRows) -> None:
    """Ensure the stored source rows match the ones the facts were loaded from."""
    if rows.original.version is None or not {*rows.original.labels} <= {
        *load.warehouse.table("crimes").labels
    }:
        fingerprints = [
            load.sources.fingerprint(layout) for layout in CRIME_LAYOUTS.values()
        ]
        run_concurrently(
            load.spark,
            [load.crime_statistics, partial(rows.store, load.sources, fingerprints)],
        )


def _update_dimensions(
    warehouse: Warehouse, rows: SourceRows
) -> tuple[DataFrame, DataFrame]:
    pairs = checkpoint(dimensions.classifications(reports.clean(rows.as_raw())))
    types = _write_dimension_with_stable_ids(
        warehouse, "crime_type", pairs.selectExpr("type AS description").distinct()
    )
    members = dimensions.filter_subtype_pairs(pairs).join(
        types, F.col("type") == F.col("description")
    )
    return types, _write_dimension_with_stable_ids(
        warehouse,
        "crime_subtype",
        members.selectExpr("type_id", "subtype AS description"),
    )


def _write_dimension_with_stable_ids(
    warehouse: Warehouse, table_name: str, members: DataFrame
) -> DataFrame:
    """Write a dimension, preserving existing members' surrogate keys and assigning the next ones to new members."""
    existing = warehouse.read_for(table_name, "crimes")
    key = existing.columns[0]
    member = f"struct({', '.join(members.columns)}) AS member"
    joined = (
        members.selectExpr(member)
        .join(existing.selectExpr(key, member), "member", "left")
        .select(key, "member.*")
    )
    max_id = existing.selectExpr(f"coalesce(max({key}), 0)").scalar()
    new_rows = add_row_numbers(
        joined.filter(f"{key} IS NULL").drop(key), members.columns, key
    )
    new_rows = new_rows.withColumn(key, F.col(key) + max_id)
    return warehouse.table(table_name).replace(
        joined.filter(f"{key} IS NOT NULL").unionByName(new_rows), [_REFRESHED]
    )


def _update_facts(
    warehouse: Warehouse, rows: SourceRows, types: DataFrame, subtypes: DataFrame
) -> None:
    """Delete and insert facts, rewriting only the affected year partitions.

    A fact can differ from a full load only if its report was corrected, it has neither a type nor a subtype key, or
    its subtype was added or removed. These candidates are counted by content in the stored and expected facts, and
    left unchanged where the counts match. False positives among the corrected reports are therefore harmless, since
    they are flagged on both sides.
    """
    table = warehouse.table("crimes")
    corrected_numbers = rows.corrected_numbers()
    ids = union_all(
        df.select("subtype_id")
        for df in (subtypes, warehouse.read_for("crime_subtype", "crimes"))
    )
    changed_ids = Lookup(
        ids.groupBy("subtype_id")
        .count()
        .filter("count = 1")
        .selectExpr("subtype_id", "true AS moved")
    )

    def select_candidates(facts: DataFrame, is_stored: bool) -> DataFrame:
        flagged = corrected_numbers.flag_candidates(
            facts, SOURCE_ID_JOIN_KEYS, "maybe_corrected"
        )
        joined = changed_ids.join(flagged, {"subtype_id": "subtype_key"}, "left")
        candidates = joined.filter(
            "maybe_corrected OR moved OR type_key IS NULL AND subtype_key IS NULL"
        )
        return candidates.selectExpr(
            f"{_FACT_STRUCT} AS fact", f"{is_stored} AS is_stored"
        )

    stored = table.read()
    expected = build_fact_rows(
        reports.conform_reports(rows.as_raw()),
        types,
        subtypes,
        WarehouseLoad.MATCHES_TYPE in table.labels,
    )
    grouped = (
        select_candidates(stored, True)
        .union(select_candidates(expected, False))
        .groupBy("fact")
    )
    differences, metrics = checkpoint_and_measure(
        grouped.agg(
            *exprs("count_if(is_stored) AS had", "count_if(NOT is_stored) AS needs")
        ).filter("had != needs"),
        years="collect_set(fact.year)",
    )
    affected = stored.filter(F.col("year").isin(metrics["years"]))
    retained = KeySet(differences.filter("had > needs").select("fact")).remove_from(
        affected, {"fact": _FACT_STRUCT}
    )
    new_id = (
        stored.selectExpr("coalesce(max(id), 0) + 1").scalar()
        + F.monotonically_increasing_id()
    )
    inserts = _replicate_rows(
        differences.selectExpr("fact", "IF(had > needs, needs, needs - had) AS copies")
    )
    pinned_versions = {"datetime": warehouse.pins("crimes")["datetime"]}
    pinned_versions |= {
        name: warehouse.table(name).version for name in ("crime_type", "crime_subtype")
    }
    table.replace(
        retained.unionByName(inserts.select(new_id.alias("id"), "fact.*")),
        [
            *(label for label in table.labels if "@" not in label),
            *map("@".join, pinned_versions.items()),
        ],
        partition_by=["year"],
        audit=partial(
            audit_facts,
            hours=warehouse.read_for("datetime", "crimes"),
            types=types,
            subtypes=subtypes,
        ),
        only=metrics["years"],
    )


def _replicate_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, exploding in two steps to keep the arrays small."""
    batches = rows.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(1, copies, {_MAX_COPIES_PER_ROW}L)) AS lot"
    )
    return batches.selectExpr(
        "*", f"explode(sequence(lot, least(lot + {_MAX_COPIES_PER_ROW - 1}, copies)))"
    )
