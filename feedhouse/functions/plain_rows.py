"""A regex fast path that skips per-field validation for clearly valid rows.

Each file's header is turned into one regular expression. It matches a whole record only if the
record has exactly the declared fields, every value is safely within its type's range, and the key
is already in canonical form. A single match both validates the row and extracts its key, several
times faster than splitting it. A record that does not match is not rejected: it falls back to the
full validation in :mod:`feedhouse.functions.values`.
"""

from __future__ import annotations

from feedhouse.functions.records import ReadOptions, literal

_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])"
_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_DATE = rf"(?:[1-9]\d\d\d-(?:{_MONTH_DAY})|{_LEAP_YEAR}-02-29)"
_TIMESTAMP = _DATE + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FLOAT = r"-?\d{1,20}+(?:\.\d++)?(?:[eE](?:-\d++|\+?0?\d))?"

# Per-type patterns that only match valid values. They exclude values near each type's limits.
_FAST_PATH_PATTERNS = {
    "bigint": r"-?(?:\d{1,18}+|[0-8]\d{18})",
    "int": r"-?(?:\d{1,9}+|1\d{9})",
    "smallint": r"-?(?:\d{1,4}+|[12]\d{4})",
    "tinyint": r"-?(?:\d{1,2}+|1[01]\d)",
    "float": _FLOAT,
    "double": _FLOAT,
    "boolean": "[01]",
    "date": _DATE,
    "timestamp": _TIMESTAMP,
    "timestamp_ntz": _TIMESTAMP,
}
_NEVER_MATCH = "'(?!)'"
# The patterns above could match these separators as part of a value.
_AMBIGUOUS_SEPARATORS = "'-+.: '"
_MAX_QUANTIFIER = 2**31 - 1

# Java's regex engine recurses for every field, so wider files fall back to per-field validation.
_HAS_FAST_PATH = "size(types) <= 64"


def row_pattern() -> str:
    """Return SQL that builds a file's row regex, with one capture group per key column.

    Records that miss the fast path are matched in full by a catch-all. Undecodable bytes appear
    as U+FFFD to the regex engine, so that character is excluded from the fast path.
    """
    type_patterns = ", ".join(
        f"'{kind}', {literal(pattern)}" for kind, pattern in _FAST_PATH_PATTERNS.items()
    )
    value_pattern = rf"""CASE
        WHEN t.kind IN ('string', 'binary') THEN concat(
            '[^\\', separator, '\\uFFFD]{{0,',
            least(if(t.kind = 'string', t.size, NULL), {_MAX_QUANTIFIER}), '}}+')
        WHEN t.kind = 'decimal' AND t.size > t.scale THEN concat(
            '-?(?=\\d)[0-8]?+\\d{{0,', t.size - t.scale - 1, '}}+(?:\\.\\d++)?')
        ELSE coalesce(try_element_at(map({type_patterns}), t.kind), {_NEVER_MATCH})
    END"""
    # Skip leading zeros in integer keys; accept non-numeric keys only if they need no escaping.
    key_prefix = rf"""CASE
        WHEN endswith(t.kind, 'int') THEN '(?!-0)(?:0(?=\\d))*+'
        WHEN t.kind IN ('decimal', 'float', 'double') THEN {_NEVER_MATCH}
        ELSE concat('(?=[^\\', separator, ',\\\\]++(?![^\\', separator, ']))')
    END"""
    field_patterns = f"""transform(types, (t, i) -> if(
        array_contains(key_positions, i),
        concat({key_prefix}, '(', {value_pattern}, ')'),
        concat('(?:', {value_pattern}, '|)')))"""
    record_pattern = rf"array_join({field_patterns}, concat('\\', separator))"
    separator_guard = (
        f"if(contains({_AMBIGUOUS_SEPARATORS}, separator), {_NEVER_MATCH}, '')"
    )
    return rf"concat('(?s)^(?:', {separator_guard}, if({_HAS_FAST_PATH}, {record_pattern}, {_NEVER_MATCH}), '\\z|.*)')"


def key_template() -> str:
    """Return SQL for the replacement string that builds a row's key from the capture groups."""
    group_ref = "concat('$', array_position(sort_array(key_positions), k))"
    return f"if({_HAS_FAST_PATH}, array_join(transform(key_positions, k -> {group_ref}), ','), '')"


def plain_key(record: str, options: ReadOptions) -> str:
    """Return SQL that extracts the key of a fast-path record.

    For any other record, the result does not satisfy :func:`is_fast_path_key`.
    """
    if options != ReadOptions():
        return "''"
    return f"regexp_replace({record}, row_pattern, key_template)"


def is_fast_path_key(key: str) -> str:
    return f"({key} != '' AND NOT startswith({key}, ','))"
