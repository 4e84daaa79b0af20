"""SQL expressions for validating, comparing and casting field values.

Spark's casts are lenient: they trim whitespace and accept ``yes``, ``NaN`` or a bare year. Each
field is therefore validated against the exact format of its type before it is cast.
"""

from __future__ import annotations

from feedhouse.functions.records import field_at

# Accepted value formats. Digits are ASCII only.
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = _INTEGER + r"(?:\.[0-9]+)?"
_FLOAT = _DECIMAL + "(?:[eE][+-]?[0-9]+)?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Spark has no codegen for lambdas, so keys with up to this many columns are built without one.
_SHORT_KEY_COLUMNS = 3


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"


def _unscaled(text: str, scale: str) -> str:
    """Return a decimal's unscaled value as a string, rounded half away from zero."""
    scientific = f"concat({text}, if(contains({text}, '.'), 'E', '.0E'), {scale})"
    return f"string(try_cast({scientific} AS decimal(38, 0)))"


def is_integer(text: str, kind: str) -> str:
    return f"({_matches_pattern(text, _INTEGER)} AND try_cast({text} AS {kind}) IS NOT NULL)"


def is_floating(text: str, kind: str) -> str:
    return f"({_matches_pattern(text, _FLOAT)} AND abs(try_cast({text} AS {kind})) < double('inf'))"


def is_valid(text: str, resolved_type: str) -> str:
    """Check that a non-empty field is a valid value of its resolved type."""
    is_valid_date = f"try_cast(substr({text}, 1, 10) AS date) IS NOT NULL"
    digit_count = f"length(ltrim('-', {_unscaled(text, f'{resolved_type}.scale')}))"
    return f"""CASE {resolved_type}.kind
        WHEN 'bigint' THEN {is_integer(text, "bigint")}
        WHEN 'string' THEN {resolved_type}.size IS NULL OR octet_length({text}) <= {resolved_type}.size
                           OR length({text}) <= {resolved_type}.size
        WHEN 'int' THEN {is_integer(text, "int")}
        WHEN 'smallint' THEN {is_integer(text, "smallint")}
        WHEN 'tinyint' THEN {is_integer(text, "tinyint")}
        WHEN 'boolean' THEN {text} IN ('0', '1')
        WHEN 'decimal' THEN {_matches_pattern(text, _DECIMAL)} AND ({digit_count} <= {resolved_type}.size) IS TRUE
        WHEN 'double' THEN {is_floating(text, "double")}
        WHEN 'float' THEN {is_floating(text, "float")}
        WHEN 'date' THEN {_matches_pattern(text, _DATE)} AND {is_valid_date}
        WHEN 'binary' THEN true
        ELSE {_matches_pattern(text, _TIMESTAMP)} AND {is_valid_date}
    END"""


def canonicalize(text: str, resolved_type: str) -> str:
    """Normalize a valid field so it compares by typed value, e.g. ``007`` equals ``7``."""
    return f"""CASE
        WHEN endswith({resolved_type}.kind, 'int') THEN string(try_cast({text} AS bigint))
        WHEN {resolved_type}.kind = 'decimal' THEN {_unscaled(text, f"{resolved_type}.scale")}
        WHEN {resolved_type}.kind = 'double' THEN string(try_cast({text} AS double) + 0d)
        WHEN {resolved_type}.kind = 'float' THEN string(try_cast({text} AS float) + 0d)
        ELSE {text}
    END"""


def cast_field(text: str, spark_type: str) -> str:
    """Cast a valid field. Timestamps are parsed as UTC regardless of the session time zone."""
    if spark_type == "timestamp":
        text = f"concat({text}, 'Z')"
    return f"try_cast({text} AS {spark_type})"


def invalid_columns(fields: str) -> str:
    """Return the names of a row's invalid columns, using ``column_names`` and ``types``."""
    field = f"get({fields}, i)"
    return f"""filter(column_names,
        (name, i) -> if({field} != '', NOT ({is_valid(field, "types[i]")}), false))"""


def has_null_key(fields: str) -> str:
    """Check whether a row is missing a value at any of its file's ``key_positions``."""
    return f"exists(key_positions, k -> coalesce(get({fields}, k), '') = '')"


def row_key(fields: str) -> str:
    """Serialize a row's key to a string. Two strings match exactly when the typed keys do.

    Key parts are comma-separated, with embedded commas and backslashes escaped. A null part is
    encoded as an empty string, which is unambiguous because values are never empty.
    """
    parts = ", ".join(
        f"if(size(key_positions) > {i}, {_key_part(fields, f'key_positions[{i}]')}, NULL)"
        for i in range(_SHORT_KEY_COLUMNS)
    )
    return f"""if(size(key_positions) <= {_SHORT_KEY_COLUMNS}, concat_ws(',', {parts}),
                  array_join(transform(key_positions, k -> {_key_part(fields, "k")}), ','))"""


def _key_part(fields: str, position: str) -> str:
    part = canonicalize(field_at(fields, position), f"types[{position}]")
    return rf"coalesce(replace(replace({part}, '\\', '\\\\'), ',', '\\,'), '')"
