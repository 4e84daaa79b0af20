"""Case and accent normalization for names, and timestamp suffixes for file names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    rpad,
    substring,
    translate,
    when,
)

# Combining accents of any script, plus Hebrew and Arabic diacritics. Vowel signs in Indic and
# South-East Asian scripts are also combining marks, but are kept because they distinguish words.
_ACCENTS = r"[\p{Mn}&&[\p{IsInherited}\p{IsHebrew}\p{IsArabic}]]"

# All precomposed accented letters have code points below the Bopomofo block.
_LAST_ACCENTED_LETTER = 0x30FF

# Matches a trailing _yyyyMMddHHmmss.SSSSSS.
_TIMESTAMP_SUFFIX = r"_[0-9]{14}\.[0-9]{6}\z"


@cache
def _base_letters() -> tuple[str, str]:
    """Return the accented lowercase letters and their base letters as two aligned strings."""
    bases = {"ς": "σ"}
    for letter in map(chr, range(0x80, _LAST_ACCENTED_LETTER + 1)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and base.isalpha() and letter == letter.lower():
            if all(unicodedata.combining(mark) for mark in marks):
                bases[letter] = base
    return "".join(bases), "".join(bases.values())


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip its accents, whether precomposed or combining.

    An accent-insensitive ICU collation would also ignore control characters and equate different
    whitespace characters, and grouping by it disables hash aggregation. A normalized string avoids
    both problems.
    """
    unaccented = regexp_replace(translate(lower(name), *_base_letters()), _ACCENTS, "")
    return when(octet_length(name) == length(name), lower(name)).otherwise(unaccented)


def add_timestamp_suffix(file_name: Column | str, timestamp: Column) -> Column:
    """Make a file name unique by appending a ``timestamp_ntz`` with microsecond precision.

    Avoids ``date_format``, which converts through the session time zone and shifts times that
    fall in a daylight saving gap.
    """
    timestamp_str = timestamp.cast("string")
    seconds = translate(substring(timestamp_str, 1, 19), "-: ", "")
    microseconds = rpad(substring(timestamp_str, 21, 6), 6, "0")
    return concat(file_name, lit("_"), seconds, lit("."), microseconds)


def strip_timestamp_suffix(file_name: Column | str) -> Column:
    """Remove one trailing timestamp from a file name."""
    return regexp_replace(file_name, _TIMESTAMP_SUFFIX, "")
