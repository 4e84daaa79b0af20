"""Mapping from declared column types to Spark types.

A resolved type is a struct. ``kind`` is the Spark type without arguments, or null for an unknown
declaration; ``size`` is a decimal's precision or a string's maximum length; ``scale`` is the
number of decimal places.
"""

from __future__ import annotations

# Type names allowed in a header, grouped by target Spark type.
DECLARED_NAMES = {
    "tinyint": ("TINYINT",),
    "smallint": ("SMALLINT",),
    "int": ("INT", "INTEGER", "Integer", "MEDIUMINT"),
    "bigint": ("BIGINT", "BigInteger"),
    "decimal": ("DECIMAL", "NUMERIC"),
    "float": ("FLOAT",),
    "double": ("REAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "date": ("DATE",),
    "timestamp_ntz": ("DATETIME", "DateTime"),
    "timestamp": ("TIMESTAMP",),
    "string": (
        "CHAR",
        "VARCHAR",
        "NCHAR",
        "NVARCHAR",
        "String",
        "TEXT",
        "MEDIUMTEXT",
        "LONGTEXT",
        "JSON",
        "TIME",
    ),
    "binary": ("BLOB", "BINARY", "VARBINARY"),
}

# Maximum number of arguments per type name. Unlisted types take none.
MAX_ARGUMENTS = {
    "DECIMAL": 2,
    "NUMERIC": 2,
    "CHAR": 1,
    "VARCHAR": 1,
    "NCHAR": 1,
    "NVARCHAR": 1,
    "String": 1,
    "BLOB": 1,
    "BINARY": 1,
    "VARBINARY": 1,
}

DEFAULT_PRECISION = 10
MAX_PRECISION = 38


def _type_kind_map() -> str:
    """Build a SQL map from each valid declaration, with arguments normalized to 0, to its kind."""
    entries = (
        f"'{name}{arguments}', '{kind}'"
        for kind, names in DECLARED_NAMES.items()
        for name in names
        for arguments in ("", "(0)", "(0,0)")[: MAX_ARGUMENTS.get(name, 0) + 1]
    )
    return f"map({', '.join(entries)})"


def resolve_types(declarations: str) -> str:
    """Parse an array of declarations such as ``DECIMAL(9,3)`` into an array of resolved types."""
    parsed = rf"""transform({declarations}, declared -> named_struct(
        'kind', try_element_at({_type_kind_map()}, regexp_replace(declared, '[0-9]+', '0')),
        'bare', NOT contains(declared, '('),
        'size', if(contains(declared, '('),
                   try_cast(regexp_substr(declared, '[0-9]+') AS bigint), NULL),
        'scale', if(contains(declared, ','),
                    try_cast(regexp_extract(declared, ',([0-9]+)') AS int), 0)))"""
    return f"""transform({parsed}, t -> named_struct(
        'kind', if(t.kind != 'decimal' OR t.bare
                   OR (t.size >= 1 AND t.size <= {MAX_PRECISION} AND t.scale <= t.size),
                   t.kind, NULL),
        'size', if(t.kind = 'decimal' AND t.bare, {DEFAULT_PRECISION}, t.size),
        'scale', t.scale))"""


def spark_type_name(resolved_type: str) -> str:
    """Format a resolved type as a Spark type name, such as ``bigint`` or ``decimal(9,3)``."""
    return f"""if({resolved_type}.kind = 'decimal',
                  concat('decimal(', {resolved_type}.size, ',', {resolved_type}.scale, ')'),
                  {resolved_type}.kind)"""
