"""Report violations of key, foreign key and check constraints, following SQL null semantics.

Every check aggregates before joining, so a heavily skewed key is a single row in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs, union_all
from beatgrid.operators.lookup import Lookup


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], primary: bool = True
) -> DataFrame:
    """Return duplicate keys with their `row_count`.

    If `primary` is true, any key containing a null is a violation. Otherwise such keys are ignored.
    """
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    counts = df.groupBy(*keys).agg(*exprs("count(1) AS row_count"))
    return counts.filter(
        f"row_count > 1 OR {has_null}"
        if primary
        else f"row_count > 1 AND NOT ({has_null})"
    )


def validate_table(
    df: DataFrame,
    key: str,
    foreign_keys: Mapping[str, tuple[DataFrame, str]],
    rules: Mapping[str, str],
) -> None:
    """Raise `ConstraintViolation` if the integer primary `key`, a foreign key or a check rule is violated.

    All checks run in one scan. Generated IDs are mostly consecutive, so their bitmaps shuffle one bit per row.
    """
    violation_exprs = {rule: f"NOT ({check})" for rule, check in rules.items()}
    parents = {
        column: Lookup(
            parent.selectExpr(
                f"{parent_key} AS _key", f"true AS _has_{column}"
            ).distinct()
        )
        for column, (parent, parent_key) in foreign_keys.items()
    }
    for column, parent in parents.items():
        df = parent.join(df, {"_key": column}, "left")
        violation_exprs[f"unknown {column}"] = (
            f"{column} IS NOT NULL AND _has_{column} IS NULL"
        )
    count_exprs = {
        rule: f"count_if({expr})"
        for rule, expr in {
            f"missing {key}": f"{key} IS NULL",
            **violation_exprs,
        }.items()
    }
    distinct_count = (
        f"bitmap_count(bitmap_construct_agg(coalesce(bitmap_bit_position({key}), 0)))"
    )
    count_exprs[f"repeated {key}"] = f"greatest(count({key}) - {distinct_count}, 0)"
    buckets = df.groupBy(*exprs(f"bitmap_bucket_number({key})"))
    bucket_counts = buckets.agg(
        *[F.expr(expr).alias(rule) for rule, expr in count_exprs.items()]
    )
    totals = bucket_counts.select(*[F.sum(rule) for rule in count_exprs]).first()
    if any(totals):
        raise ConstraintViolation(
            "; ".join(
                f"{rule}: {total}" for rule, total in zip(count_exprs, totals) if total
            )
        )


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null foreign key absent from `parent` as `missing_value`, with its `orphan_rows` count."""
    values = child.selectExpr(f"{foreign_key} AS missing_value").filter(
        "missing_value IS NOT NULL"
    )
    counts = values.groupBy("missing_value").agg(*exprs("count(1) AS orphan_rows"))
    return counts.join(
        parent.selectExpr(f"{parent_key} AS missing_value"),
        "missing_value",
        "left_anti",
    )


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean column marking rows with a duplicate key. Keys containing a null are never duplicates."""
    duplicates = find_duplicate_keys(df, keys, primary=False).selectExpr(
        *keys, f"true AS {flag_col}"
    )
    return df.join(duplicates, list(keys), "left").selectExpr(
        *df.columns, f"{flag_col} IS NOT NULL AS {flag_col}"
    )


def flag_orphans(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str,
    flag_col: str,
) -> DataFrame:
    """Add a boolean column marking non-null foreign keys absent from `parent`. `parent_key` must be unique."""
    joined = child.join(
        parent.selectExpr(f"{parent_key} AS _parent"),
        F.expr(f"{foreign_key} = _parent"),
        "left",
    )
    return joined.selectExpr(
        "* EXCEPT (_parent)",
        f"{foreign_key} IS NOT NULL AND _parent IS NULL AS {flag_col}",
    )


def cascade_delete(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Drop orphaned child rows, keeping those whose foreign key is null or still present in `parent`."""
    return (
        flag_orphans(child, foreign_key, parent, parent_key, "_orphan")
        .filter("NOT _orphan")
        .drop("_orphan")
    )


def count_rule_outcomes(rules: Mapping[str, str]) -> Column:
    """Build the `outcomes` aggregate, which counts the rows where each rule is true, false and null."""
    outcomes = ", ".join(
        f"""named_struct('rule', '{rule}', 'passed', count_if({check}), 'failed', count_if(NOT ({check})),
            'unknown_rows', count_if(({check}) IS NULL))"""
        for rule, check in rules.items()
    )
    return F.expr(f"array({outcomes}) AS outcomes")


def find_failing_rows(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return one row per failed `rule` and JSON-encoded `record`. A rule that evaluates to null does not fail."""
    failed_rules = ", ".join(
        f"IF(NOT ({check}), '{rule}', NULL)" for rule, check in rules.items()
    )
    return (
        df.filter(" OR ".join(f"NOT ({check})" for check in rules.values()))
        .selectExpr(
            f"explode(array({failed_rules})) AS rule", "to_json(struct(*)) AS record"
        )
        .filter("rule IS NOT NULL")
    )


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintViolation` if any DataFrame in `violations` has rows. All are evaluated in one query."""
    examples = union_all(
        df.selectExpr(f"'{rule}' AS rule", "to_json(struct(*)) AS example")
        for rule, df in violations.items()
    )
    failures = (
        examples.groupBy("rule").agg(*exprs("count(1)", "min(example)")).collect()
    )
    if failures:
        raise ConstraintViolation(
            "; ".join(
                f"{rule}: {count}, such as {example}"
                for rule, count, example in failures
            )
        )
