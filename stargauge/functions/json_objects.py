"""Strict parsing of one JSON object per line, built on ``from_json``.

On its own, ``from_json`` stops after the first value and ignores trailing content. Each line is
therefore wrapped in an envelope, as the first of two array elements. The line is exactly one object
if parsing succeeds and the second element is the end sentinel.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.execution import quoted

# Envelope keys are randomly generated per process, so input lines cannot spoof them.
_ITEMS, _END, _ERROR = (f"_{secrets.token_hex(8)}" for _ in range(3))

# Disable non-standard JSON extensions, and lift size limits that would flag valid lines as malformed.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
    "columnNameOfCorruptRecord": _ERROR,
}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"


def parse_fields(line: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields into an envelope, as strings so type mismatches cannot fail a line."""
    fields_ddl = ", ".join(f"{quoted(name)}: string" for name in [*field_names, _END])
    return _parse(line, f"struct<{fields_ddl}>")


def parse_members(line: Column | str) -> Column:
    """Parse all top-level members into an envelope for :func:`get_members`.

    Values are parsed as text, so each string is first prefixed with a marker to distinguish ``"4"`` from ``4``.
    """
    marked_line = F.regexp_replace(line, _STRING_LITERAL, f'"{_STRING_MARKER}$1"')
    return _parse(marked_line, "map<string, string>")


def is_object(envelope: Column) -> Column:
    """Return whether the parsed line was exactly one standard JSON object."""
    items = envelope[_ITEMS]
    return (
        envelope[_ERROR].isNull()
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)[_END].isNotNull()
        & (F.size(items) == 2)
    )


def get_parsed_object(envelope: Column) -> Column:
    """Return the parsed object. The result is only valid where :func:`is_object` is true."""
    return F.get(envelope[_ITEMS], 0)


def get_members(envelope: Column) -> Column:
    """Return an object's ``(key, value)`` pairs with string markers, keeping the first of any duplicate keys."""
    keys = F.map_keys(get_parsed_object(envelope))
    entries = F.map_entries(get_parsed_object(envelope))
    deduplicated = F.filter(
        entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def get_member_name(key: Column) -> Column:
    """Strip the string marker from a key to recover its original name."""
    return F.substr(key, F.lit(len(_STRING_MARKER) + 1))


def get_member_type(value: Column) -> Column:
    """Return the JSON type of a value from :func:`get_members`. Only integer literals count as integers."""
    return (
        F.when(value.startswith(_STRING_MARKER), "string")
        .when(value.rlike(r"^-?\d++\z"), "integer")
        .when(value.isNull(), "null")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("float")
    )


def is_blank(line: Column | str) -> Column:
    """Return whether the line is empty or contains only JSON whitespace."""
    return F.btrim(line, F.lit(" \t\r\n")) == ""


def _parse(line: Column | str, item_type: str) -> Column:
    envelope = F.concat(F.lit(f'{{"{_ITEMS}":['), line, F.lit(f',{{"{_END}":""}}]}}'))
    return F.from_json(
        envelope, f"{_ITEMS} array<{item_type}>, {_ERROR} string", _STRICT_JSON_OPTIONS
    )
