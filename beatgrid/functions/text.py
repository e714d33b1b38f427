"""Strict string parsing. Spark's built-in casts also accept surrounding whitespace, `NaN`, `1d` and partial dates."""

from __future__ import annotations

import re

from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

from beatgrid.functions.geometry import is_finite

DECIMAL = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# OPEN_FIELD matches a quoted field without its closing quote. _STRICT_FIELD allows quotes only in quoted fields.
OPEN_FIELD = r'"(?:[^"]++|"")*+'
_STRICT_FIELD = rf'(?:{OPEN_FIELD}"|[^",]*+)'


def full_match(text: str, pattern: str) -> str:
    """Check whether the pattern matches the entire string; unlike `$`, this does not ignore a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_decimal(text: str) -> str:
    """Parse an ASCII decimal with optional surrounding spaces as a double; return null for any other input."""
    # Fast path: only a plain decimal still casts with an exponent appended, so nearly all rows skip the regex.
    fast_path = f"IF({text} >= '+' AND {text} < ':', try_cast(concat({text}, 'e0') AS double), NULL)"
    return f"coalesce({fast_path}, IF({full_match(text, f' *+{DECIMAL} *+')}, try_cast({text} AS double), NULL))"


def conforms_to_type(text: str, data_type: DataType) -> str:
    """Check whether a non-null string is a valid, in-range value of `data_type` without trimming."""
    value = f"try_cast({text} AS {data_type.simpleString()})"
    if isinstance(data_type, StringType):
        return "true"
    if isinstance(data_type, IntegralType):
        return f"({full_match(text, '[+-]?[0-9]+')} AND {value} IS NOT NULL)"
    if isinstance(data_type, DoubleType):
        return f"({full_match(text, DECIMAL)} AND {is_finite(value)})"
    if isinstance(data_type, DateType):
        return f"({full_match(text, '(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')} AND {value} IS NOT NULL)"
    raise TypeError(f"no strict parser for {data_type.simpleString()}")


def strip_carriage_return(line: str) -> str:
    """Remove a line's trailing carriage return, if present."""
    return rf"IF(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"


def lenient_field_pattern(separator: str) -> str:
    """Return a field regex that treats quotes as literal characters unless the field starts with one."""
    return rf'(?:{OPEN_FIELD}"|[^"{separator}][^{separator}]*+|)'


def split_raw_fields(
    record: str, separator: str = ",", pattern: str = _STRICT_FIELD
) -> str:
    """Split a record into fields, preserving quotes; return null if its quoting is malformed.

    `from_csv` is unsuitable here because it silently repairs unescaped and unclosed quotes.
    """
    terminated = f"concat({record}, '{separator}')"
    sep_re = re.escape(separator)
    return f"""CASE
        WHEN NOT contains({record}, '"') THEN split({record}, r'{sep_re}')
        WHEN {full_match(terminated, f"(?:{pattern}{sep_re})++")} THEN regexp_extract_all({terminated}, r'({pattern}){sep_re}')
    END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a raw field. An empty field becomes null if unquoted, or an empty string if quoted."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), nullif({field}, ''))"""
