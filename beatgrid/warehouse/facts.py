"""Transformations from reports to fact rows.

A fact references its subtype if the report has one, and otherwise its type. Subtypes are joined on
description alone, so a description shared by two types fans one report out into two facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.functions.calendar import date_key, date_from_key, hour_from_key
from beatgrid.operators.constraints import validate_table
from beatgrid.operators.lookup import Lookup

# The two foreign keys are mutually exclusive, but both may be null.
EXCLUSIVE_KEYS = "type_key IS NULL OR subtype_key IS NULL"


class Classifier:
    """Converts reports to facts without assigning surrogate keys. `subtype_pairs` holds `type` and `subtype`."""

    def __init__(self, subtype_pairs: DataFrame):
        self._members = Lookup(
            subtype_pairs.selectExpr("subtype AS _subtype", "type AS _parent")
        )

    @property
    def has_subtypes(self) -> bool:
        """Whether the subtype lookup has any rows."""
        return self._members.stats["rows"] > 0

    def facts(self, reports: DataFrame) -> DataFrame:
        """Return one row per fact, with `type` and `subtype` resolved to their dimension values."""
        return self._members.join(reports, {"_subtype": "subtype"}, "left").selectExpr(
            "* EXCEPT (type, subtype, _parent)",
            "IF(subtype IS NULL, type, _parent) AS type",
            "IF(_parent IS NULL, NULL, subtype) AS subtype",
        )


def build_fact_rows(
    reports: DataFrame, types: DataFrame, subtypes: DataFrame, match_type: bool = False
) -> DataFrame:
    """Build the fact table rows. With `match_type`, a subtype must also belong to the report's own type."""
    type_lookup = Lookup(
        types.selectExpr("description AS _type", "type_id AS _type_id")
    )
    subtype_lookup = Lookup(
        subtypes.selectExpr(
            "description AS _subtype", "type_id AS _parent_id", "subtype_id"
        )
    )
    with_type = type_lookup.join(reports, {"_type": "type"}, "left")
    return subtype_lookup.join(
        with_type,
        {"_subtype": "subtype"},
        "left",
        "_parent_id = _type_id" if match_type else "true",
    ).selectExpr(
        "monotonically_increasing_id() + 1 AS id",
        "layout",
        "source_id",
        "x",
        "y",
        f"{date_key('fecha', 'hour')} AS date_key",
        "IF(subtype IS NULL, _type_id, NULL) AS type_key",
        "subtype_id AS subtype_key",
        "year",
    )


def audit_facts(
    facts: DataFrame, hours: DataFrame, types: DataFrame, subtypes: DataFrame
) -> None:
    """Raise on duplicate IDs, orphaned foreign keys, or facts with both a type key and a subtype key."""
    foreign_keys = {
        "date_key": (hours, "date_key"),
        "type_key": (types, "type_id"),
        "subtype_key": (subtypes, "subtype_id"),
    }
    validate_table(facts, "id", foreign_keys, {"both keys": EXCLUSIVE_KEYS})


def with_dates(facts: DataFrame) -> DataFrame:
    """Add `fecha` and `hour`, derived from each fact's `date_key`."""
    return facts.selectExpr(
        "*",
        f"{date_from_key('date_key')} AS fecha",
        f"{hour_from_key('date_key')} AS hour",
    )


def with_descriptions(
    facts: DataFrame, types: DataFrame, subtypes: DataFrame
) -> DataFrame:
    """Add `type` and `subtype` from the dimensions. A fact with a subtype key gets that subtype's parent type."""
    subtype_lookup = Lookup(
        subtypes.selectExpr(
            "subtype_id AS _id", "type_id AS _parent_id", "description AS subtype"
        )
    )
    type_lookup = Lookup(types.selectExpr("type_id AS _id", "description AS type"))
    with_subtype = subtype_lookup.join(facts, {"_id": "subtype_key"}, "left")
    return type_lookup.join(
        with_subtype, {"_id": "coalesce(type_key, _parent_id)"}, "left"
    ).drop("_parent_id")
