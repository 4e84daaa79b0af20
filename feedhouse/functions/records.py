"""SQL expressions for splitting text into records and records into fields.

The expressions read the delimiters from the columns ``separator``, ``record_end`` and
``comment_mark``. In an array of fields, an empty or missing element represents null.
"""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from feedhouse.functions.evaluation import let

HEADER_RECORDS = 4


@dataclass(frozen=True)
class Dialect:
    """The three delimiter characters of a feed file. The format has no quoting or escaping."""

    separator: str = "\x01"
    record_end: str = "\x02"
    comment_mark: str = "#"

    def __post_init__(self) -> None:
        chars = astuple(self)
        if len(set(chars)) < 3 or any(
            len(char) != 1 or char.isalnum() for char in chars
        ):
            raise ValueError(
                f"a dialect needs three different non-alphanumeric marks: {chars}"
            )

    def columns(self) -> dict[str, Column]:
        return {name: lit(char) for name, char in asdict(self).items()}


DEFAULT_DIALECT = Dialect()
DIALECTS = {
    "standard": DEFAULT_DIALECT,
    "pipe": Dialect("|", "~", "%"),
    "tab": Dialect("\t", "\x1e", ";"),
}

# Strings that DataFrame libraries and spreadsheets commonly parse as null.
COMMON_NULL_WORDS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class ReadOptions:
    """Lossy parsing options for feeds that rely on them. All are disabled by default.

    ``null_words`` are parsed as null in every column, including names. With ``inline_comments``,
    a record is truncated at the first comment character, so ``C# Trio`` becomes ``C``.
    """

    null_words: tuple[str, ...] = ()
    inline_comments: bool = False


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_at(text: str, delimiter: str) -> str:
    """Split on a single character, backslash-escaped to use Java's non-regex fast path."""
    return rf"split({text}, concat('\\', {delimiter}), -1)"


def split_records(text: str) -> str:
    """Split a whole file into records, keeping any non-empty text after the last terminator."""
    segments = rf"split({text}, concat('\\', record_end, '(?:\r?\n)?'), -1)"
    records = "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))"
    return let("pieces", segments, records)


def line_break_length(segment: str) -> str:
    """Return the length of the leading line break, which belongs to the preceding terminator."""
    return rf"""CASE WHEN startswith({segment}, '\n') THEN 1
                     WHEN startswith({segment}, '\r\n') THEN 2 ELSE 0 END"""


def is_data(record: str) -> str:
    """Check that a record is neither empty nor a comment."""
    return f"({record} != '' AND NOT startswith({record}, comment_mark))"


def _strip_inline_comment(record: str, options: ReadOptions) -> str:
    return (
        f"substring_index({record}, comment_mark, 1)"
        if options.inline_comments
        else record
    )


def field_count(record: str, options: ReadOptions = ReadOptions()) -> str:
    """Count a record's fields from its separators, without splitting it."""
    text = _strip_inline_comment(record, options)
    separator_bytes = f"octet_length({text}) - octet_length(replace({text}, separator))"
    return f"(int(({separator_bytes}) div octet_length(separator)) + 1)"


def split_fields(record: str, options: ReadOptions) -> str:
    """Split a record into an array of string fields."""
    fields = split_at(_strip_inline_comment(record, options), "separator")
    if options.null_words:
        null_literals = ", ".join(map(literal, options.null_words))
        fields = f"transform({fields}, word -> if(word IN ({null_literals}), '', word))"
    return fields


def field_at(fields: str, position: str | int) -> str:
    """Return the field at a zero-based position, or null if it is empty or missing."""
    field = f"get({fields}, {position})"
    return f"if({field} = '', NULL, {field})"
