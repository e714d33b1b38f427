"""Test constraint, key, lookup and time series operators on inputs small enough to verify by hand."""

from __future__ import annotations

from contextlib import nullcontext

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from beatgrid.frames import create_small_dataframe
from beatgrid.operators import constraints, series
from beatgrid.operators.keys import add_row_numbers
from beatgrid.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    KeySet,
    Lookup,
    find_hot_keys,
)
from beatgrid.plans.paths import rating_expr
from beatgrid.sources.tables import Table
from beatgrid.warehouse.facts import audit_facts
from tests.support import assert_rows_equal


def test_null_violates_primary_key_but_not_unique_constraint(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (None, "b"), (3, "c")]
    df = create_small_dataframe(spark, rows, "code int, name string")
    assert_rows_equal(
        constraints.find_duplicate_keys(df, ["code"]), [(1, 2), (2, 2), (None, 1)]
    )
    assert_rows_equal(
        constraints.find_duplicate_keys(df, ["code", "name"], primary=False),
        [(1, "a", 2)],
    )


@pytest.mark.parametrize(
    ("extra", "sound"),
    [(2**40, True), (0, False), (-5, False), (70_000, False), (None, False)],
)
def test_validate_table_rejects_duplicate_and_null_ids(spark, extra, sound):
    ids_df = spark.range(-40_000, 80_000).union(
        create_small_dataframe(spark, [(extra,)], "id bigint")
    )
    with (
        nullcontext()
        if sound
        else pytest.raises(constraints.ConstraintViolation, match="id: 1")
    ):
        constraints.validate_table(ids_df, "id", {}, {})


def test_fact_audit_reports_each_violated_rule(spark):
    facts = [
        (1, 1, 1, None),
        (1, 1, None, 1),
        (2, 9, None, None),
        (3, 1, 9, None),
        (4, 1, None, 9),
        (5, 1, 1, 1),
    ]
    facts = create_small_dataframe(
        spark, facts, "id bigint, date_key bigint, type_key bigint, subtype_key bigint"
    )
    with pytest.raises(constraints.ConstraintViolation) as exc_info:
        audit_facts(
            facts,
            *(
                spark.range(1, 2).toDF(key)
                for key in ("date_key", "type_id", "subtype_id")
            ),
        )
    rules = [
        "both keys",
        "unknown date_key",
        "unknown type_key",
        "unknown subtype_key",
        "repeated id",
    ]
    assert str(exc_info.value) == "; ".join(f"{rule}: 1" for rule in rules)


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_salts_only_hot_keys(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "int(IF(id % 3 = 0, 7, id)) AS key"
    )
    lookup = Lookup(spark.range(50_000).selectExpr("id AS _key", "-id AS value"))
    assert len(find_hot_keys(skewed_df, lookup.frame, {"_key": "key"})) == 1
    joined_pdf = (
        lookup.join(skewed_df, {"_key": "key"}, "left")
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        len(joined_pdf) == 60_000
        and (joined_pdf.value == -joined_pdf.key).sum()
        == (joined_pdf.key < 50_000).sum()
    )
    assert joined_pdf[joined_pdf.key == 7].task.nunique() > 3


def test_orphan_check_and_cascade_delete_ignore_null_foreign_keys(spark):
    child_df = create_small_dataframe(
        spark, [(1,), (2,), (2,), (None,)], "parent_id bigint"
    )
    assert_rows_equal(
        constraints.find_orphan_keys(child_df, "parent_id", spark.range(2), "id"),
        [(2, 2)],
    )
    assert_rows_equal(
        constraints.cascade_delete(child_df, "parent_id", spark.range(2), "id"),
        [(1,), (None,)],
    )


def test_null_rule_result_is_not_a_failure(spark):
    df = create_small_dataframe(spark, [(1,), (-4,), (None,)], "n int")
    rules = {"positive": "n > 0", "odd": "n % 2 = 1"}
    outcomes_df = df.select(constraints.count_rule_outcomes(rules)).selectExpr(
        "inline(outcomes)"
    )
    assert_rows_equal(outcomes_df, [("positive", 1, 1, 1), ("odd", 1, 1, 1)])
    assert_rows_equal(
        constraints.find_failing_rows(df, rules),
        [("positive", '{"n":-4}'), ("odd", '{"n":-4}')],
    )


def test_constraint_violation_includes_sample_row(spark):
    constraints.require_no_violations({"nothing": spark.range(0)})
    with pytest.raises(
        constraints.ConstraintViolation, match='strays: 2, such as {"id":3}'
    ):
        constraints.require_no_violations(
            {"nothing": spark.range(0), "strays": spark.range(3, 5)}
        )


@pytest.mark.usefixtures("as_if_huge")
def test_rows_are_numbered_in_order_across_partitions(spark):
    assert_rows_equal(
        add_row_numbers(spark.range(1000), [F.desc("id")], "place"),
        [(1000 - i, i) for i in range(1000)],
    )


def test_task_retries_do_not_double_count_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    flaky_df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    assert Lookup(flaky_df).stats["rows"] == 50_000
    assert Table(spark, tmp_path).replace(flaky_df).count() == 50_000
    assert (
        add_row_numbers(flaky_df, ["id"], "place").where("place = id + 1").count()
        == 50_000
    )


def test_lookup_counts_nested_data_toward_broadcast_limit(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "5000")
    assert Lookup(spark.range(1).selectExpr("array(struct('short')) AS notes")).is_small
    assert not Lookup(
        spark.range(1).selectExpr("array(struct(repeat('long', 2000))) AS notes")
    ).is_small
    assert not Lookup(
        spark.range(1).selectExpr("sequence(1, 2000) AS numbers")
    ).is_small


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_too_large_to_broadcast_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=8).selectExpr("id DIV 8000 AS key")
    joined_df = Lookup(
        spark.range(3).selectExpr("id AS _key", "id + 10 AS value")
    ).join(skewed_df, {"_key": "key"})
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 4000


@pytest.mark.parametrize(
    ("limit", "most_flagged"), [(10**6, 1000), (5000, 1100), (300, 10_000), (0, 10_000)]
)
def test_key_set_removal_is_exact_despite_filter_false_positives(
    spark, configure, limit, most_flagged
):
    configure(BROADCAST_LIMIT_SETTING, str(limit))
    keys_to_remove = [(1, str(n)) for n in range(0, 5000, 10)]
    unmatched_rows = [
        *((1, str(n)) for n in range(5000) if n % 10),
        (1, None),
        (None, "0"),
    ] * 2
    df = create_small_dataframe(
        spark, keys_to_remove * 2 + unmatched_rows, "kind int, code string"
    )
    key_set = KeySet(
        create_small_dataframe(
            spark, [*keys_to_remove, (1, None)], "_kind bigint, _code string"
        )
    )
    join_keys = {"_code": "code", "_kind": "kind"}
    assert_rows_equal(key_set.remove_from(df, join_keys), unmatched_rows)
    assert (
        1000
        <= key_set.flag_candidates(df, join_keys, "flag").where("flag").count()
        <= most_flagged
    )


@pytest.mark.usefixtures("as_if_huge")
def test_key_set_compares_structs_with_join_semantics(spark):
    key_set = KeySet(
        create_small_dataframe(
            spark, [(0.0, None)], "x double, name string"
        ).selectExpr("struct(*) AS _key")
    )
    df = create_small_dataframe(
        spark,
        [(0.0, None), (-0.0, None), (0.0, "a"), (None, None)],
        "x double, name string",
    )
    assert_rows_equal(
        key_set.remove_from(df, {"_key": "struct(x, name)"}), [(0.0, "a"), (None, None)]
    )


def test_top_by_cumulative_share_stops_at_first_row_reaching_threshold(spark):
    rows = [
        (1, "b", 5),
        (1, None, 5),
        (1, "a", 5),
        (1, "c", 5),
        (2, "a", 9),
        (2, "b", 1),
    ]
    counts_df = create_small_dataframe(spark, rows, "year int, name string, n bigint")
    top_df = series.top_by_cumulative_share(counts_df, "year", "n", ["name"], "share")
    assert_rows_equal(top_df, [(1, "a", 5, 0.25), (1, "b", 5, 0.5), (2, "a", 9, 0.9)])


def test_period_change_is_null_when_previous_period_is_missing(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 5), ("a", 2, 3), ("a", 4, 9), ("b", 3, 1)],
        "key string, year int, n int",
    )
    changes_df = series.add_period_change(df, "key", "year", "n", "change").select(
        "year", "change"
    )
    assert_rows_equal(changes_df, [(1, None), (2, -2), (3, None), (4, None)])


def test_filter_above_group_mean_excludes_count_at_threshold(spark):
    df = create_small_dataframe(
        spark,
        [("at", 9), ("at", 1), ("above", 10), ("above", 1)],
        "key string, n bigint",
    )
    assert_rows_equal(
        series.filter_above_group_mean(df, "key", "n", 1.8), [("above", 10)]
    )


@pytest.mark.parametrize("unit", [1, 10**11])
def test_detect_spikes_excludes_count_at_threshold(spark, unit):
    rows = [
        ("at", 1, 2 * unit),
        ("at", 3, 4 * unit),
        ("above", 1, 2 * unit),
        ("above", 3, 4 * unit + 1),
    ]
    spikes_df = series.detect_spikes(
        create_small_dataframe(spark, rows, "key string, day int, n bigint"),
        "key",
        "day",
        "n",
        2,
        3,
    )
    assert_rows_equal(
        spikes_df.where("day = 3"),
        [("above", 3, 4 * unit + 1, float(unit), float(unit))],
    )


def test_intervals_merge_below_gap_threshold_even_when_nested(spark):
    intervals = [
        (1, 0, 100, 3),
        (1, 10, 12, 2),
        (1, 171, 171, 1),
        (1, 243, 243, 1),
        (1, 243, 243, 1),
        (2, 50, 50, 1),
    ]
    merged_df = series.merge_intervals(
        create_small_dataframe(spark, intervals, "key int, a int, b int, n int"),
        ["key"],
        "a",
        "b",
        "n",
        72,
    )
    assert_rows_equal(merged_df, [(1, 0, 171, 6), (1, 243, 243, 2), (2, 50, 50, 1)])


def test_rating_is_null_at_dangerous_threshold(spark):
    expected = [
        (0.0, "safe"),
        (-0.0005, "unsafe"),
        (-0.001, None),
        (-0.002, "dangerous"),
        (None, None),
    ]
    assert_rows_equal(
        create_small_dataframe(spark, expected, "gap double").selectExpr(
            "gap", rating_expr("gap")
        ),
        expected,
    )
