"""Generate a small catalog dataset of edge cases.

All data is synthetic, and much of the text is intentionally corrupted.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from feedhouse.sources.tables import SCHEMAS
from tests.support.sequential import (
    INVALID,
    DIALECT_DELIMITERS,
    parse_value,
    spark_type,
)

INTEGER_SAMPLES = [
    "0",
    "-0",
    "+0",
    "7",
    "007",
    "+7",
    "-7",
    "127",
    "128",
    "-128",
    "-129",
    "119",
    "32767",
    "32768",
    "-32768",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9007199254740992",
    "-9007199254740993",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 30 + "5",
    " 7",
    "7 ",
    "7\n",
    "7.0",
    "1e3",
    "٣",
    "-",
    "0x1F",
    "NA",
]
DECIMAL_SAMPLES = [
    "0",
    "-0",
    "0.0",
    "-0.0004",
    "1",
    "1.0",
    "1.5",
    "1.50",
    "-1.5",
    "+1.5",
    "2.5",
    "0.995",
    "0.994",
    "9.995",
    "99.95",
    "99.94",
    "999999.9994",
    "999999.9995",
    "9999999999.5",
    "9" * 38,
    "-" + "9" * 38 + ".4",
    "9" * 38 + ".5",
    "0." + "9" * 45,
    "0" * 45 + "1.25",
    "1.5e-07",
    "15E-8",
    "1e38",
    "1e39",
    "1e309",
    "1e-400",
    "16777217",
    "16777216",
    ".5",
    "5.",
    "1,5",
    "NaN",
    "Infinity",
    "1.5d",
    "1.5 ",
]
DATETIME_SAMPLES = [
    "2024-02-29",
    "2023-02-29",
    "1900-02-29",
    "2024-04-31",
    "2024-12-31",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-1-2",
    "2024-13-01",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "0001-01-01 00:00:00",
    "2024-02-29 23:59:59",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-01-01T00:00:00",
    "2024-01-01 00:00:00.5",
    "2023-02-29 00:00:00",
]
INVALID_UTF8_SAMPLES = [
    b"\xff",
    b"\xc0\x80",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
    b"\xe2",
]
TEXT_SAMPLES = [
    "a",
    "A",
    "a ",
    " ",
    "007",
    "7",
    "NA",
    "na",
    "null",
    "#N/A",
    "a,",
    ",a",
    ",",
    "\\",
    "\\,",
    "$1",
    "C#",
    "a%b",
    "a;b",
    '"q',
    "x\ny",
    "\r\n",
    "é😀ß",
    "😀😀😀😀",
    "abcd",
    "\ufffd",
    "\ufeffa",
    "0",
    "1",
]
DECLARED_TYPES = [
    "TINYINT",
    "SMALLINT",
    "INT",
    "BigInteger",
    "DECIMAL",
    "NUMERIC(3,1)",
    "DECIMAL(2,2)",
    "DECIMAL(38)",
    "DECIMAL(38,38)",
    "DECIMAL(09,03)",
    "FLOAT",
    "REAL",
    "BOOLEAN",
    "DATE",
    "DATETIME",
    "TIMESTAMP",
    "CHAR",
    "VARCHAR(3)",
    "String(99999999999)",
    "TEXT",
    "BLOB",
    "VARBINARY(1)",
]
UNKNOWN_DECLARED_TYPES = [
    "text",
    "",
    "INT(4)",
    "TEXT(5)",
    "DECIMAL(0)",
    "DECIMAL(39)",
    "DECIMAL(2,3)",
    "DECIMAL(9, 3)",
    "VARCHAR(n)",
    "VARCHAR()",
    "VARCHAR(1,2)",
    "BIGINT\n",
    "DECIMAL(99999999999999999999)",
    "INT0",
]
COLUMN_NAMES = [
    "id",
    "Name",
    "a.b",
    "`x`",
    "",
    "_origin",
    "key",
    "first",
    "two words",
    "é",
    "it's",
]
BAD_FILE_NAMES = [
    "_READY",
    ".hidden",
    ".artist.crc",
    "artist.txt",
    "a b%20[1]*",
    "é",
    "9lives",
    "a:b",
    "artist_20240310041500.250000",
    "genre_20240310041500.250000",
]
KNOWN_TABLES = {
    "artist": (
        {
            "artist_id": "BIGINT",
            "name": "VARCHAR(1000)",
            "is_actual_artist": "INTEGER",
            "view_url": "VARCHAR(1000)",
        },
        ["artist_id"],
    ),
    "genre": (
        {"genre_id": "BIGINT", "parent_id": "BIGINT", "name": "VARCHAR(200)"},
        ["genre_id"],
    ),
    "genre_artist": (
        {"genre_id": "BIGINT", "artist_id": "BIGINT", "is_primary": "INTEGER"},
        ["genre_id", "artist_id"],
    ),
    "release_price": (
        {
            "release_id": "BIGINT",
            "storefront_code": "VARCHAR(3)",
            "retail_price": "DECIMAL(9,3)",
            "is_preorder": "BOOLEAN",
            "changed_at": "DATETIME",
            "popularity": "FLOAT",
        },
        ["release_id", "storefront_code"],
    ),
}
NAME_SAMPLES = [
    None,
    "",
    " ",
    "Rock",
    "rock",
    "Röck",
    "Ro\u0308ck",
    "RÖCK",
    "Rock ",
    "Ro ck",
    "Ro\u00a0ck",
    "Ro-ck",
    "ΟΔΟΣ",
    "οδός",
    "Ёлка",
    "елка",
    "😀",
    "\uffee",
    "a --> b",
    "a",
    "b",
    "NA",
]
# This local time falls in the North American daylight saving time gap.
START_TIME = datetime(2024, 3, 10, 2, 30)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_boundary_values(declared_type: str) -> list[str]:
    """Return valid and invalid boundary values for a declared type, as strings."""
    data_type = spark_type(declared_type)
    if data_type.endswith("int"):
        return INTEGER_SAMPLES
    if data_type.startswith(("decimal", "float", "double")):
        return DECIMAL_SAMPLES
    return (
        DATETIME_SAMPLES
        if data_type.startswith(("date", "timestamp"))
        else TEXT_SAMPLES
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema_ddl, tables.get(name, []))
    return str(data_dir)


def write_table(path: Path, schema_ddl: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        {
            c: ARROW_TYPES[data_type]
            for c, data_type in map(str.split, schema_ddl.split(","))
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    tables = (
        _generate_deliveries(rng)
        | _generate_catalog(rng)
        | {"upload_files": _generate_uploads(rng)}
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(data_dir, **tables)


def _generate_layout(rng: Random) -> tuple[dict[str, str], list[str]]:
    names = rng.sample(COLUMN_NAMES, rng.randint(1, 6))
    return {name: rng.choice(DECLARED_TYPES) for name in names}, names[
        : rng.randint(1, 2)
    ]


def _vary_layout(rng: Random, types: dict[str, str], key: list[str], is_full: bool):
    """Simulate schema drift for one file. A full export keeps all columns and the primary key."""
    columns = [c for c in types.items() if is_full or c[0] in key or rng.random() < 0.7]
    if rng.random() < 0.15:
        columns.append(("extra", rng.choice(["INT", "INTEGER"])))
    rng.shuffle(columns)
    if not is_full and rng.random() < 0.08:
        key = [*key, columns[0][0]]
    return dict(columns), rng.sample(key, len(key))


def _generate_field(rng: Random, name: str, declared_type: str) -> str:
    if name.endswith("_id"):
        return rng.choice(["", "", "00"]) + str(rng.randint(1, 9))
    if name.startswith("is_"):
        return rng.choice("1110")
    valid_values = [
        text
        for text in get_boundary_values(declared_type)
        if parse_value(text, declared_type) is not INVALID
    ]
    return rng.choice(valid_values)


def _generate_records(
    rng: Random, layout, delimiters: str, mode: str | None = None
) -> list[str]:
    separator, _, comment_mark = delimiters
    mode = mode or rng.choice(["FULL", "full", "FULL ", "", *["INCREMENTAL"] * 5])
    types, key = _vary_layout(rng, *layout, is_full=mode.upper() == "FULL")
    rows = {}
    for _ in range(rng.choice([0, *range(1, 16)])):
        row = {
            column: _generate_field(rng, column, declared_type)
            for column, declared_type in types.items()
        }
        row |= {
            column: "" for column in row if column not in key and rng.random() < 0.2
        }
        rows[tuple(parse_value(row[c], types[c]) for c in key)] = separator.join(
            row.values()
        )
    body = [
        row.rstrip(separator) if rng.random() < 0.3 else row for row in rows.values()
    ]
    boundary_record = separator.join(
        rng.choice(["", *get_boundary_values(declared_type)])
        for declared_type in types.values()
    )
    for extra_record in [
        "",
        f"{comment_mark} note",
        separator * len(types),
        boundary_record,
        *body[:1],
    ]:
        if rng.random() < 0.12:
            body.insert(rng.randint(0, len(body)), extra_record)
    header = [
        comment_mark + separator.join(types) + comment_mark * rng.randint(0, 1),
        f"{comment_mark}{rng.choice(['primaryKey', ' my PRIMARYKEYs'])}:{separator.join(key)}",
        f"{comment_mark}dbTypes:{separator.join(types.values())}",
        f"{comment_mark}exportMode:{mode}",
    ]
    return (
        _corrupt_records(rng, header, body, separator)
        if rng.random() < 0.15
        else header + body
    )


def _corrupt_records(
    rng: Random, header: list[str], body: list[str], separator: str
) -> list[str]:
    line_index = rng.randrange(4)
    unknown_type = rng.choice(UNKNOWN_DECLARED_TYPES)
    position, replacement = rng.choice(
        [
            (line_index, header[line_index][1:]),
            (line_index, header[line_index] + ":"),
            (line_index, ""),
            (0, "\ufeff" + header[0]),
            (0, "\n" + header[0]),
            (0, f"{header[0]}{separator}É{separator}é"),
            (1, header[1] + "?"),
            (2, header[2] + separator + unknown_type),
            (
                2,
                header[2].rstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ(),0123456789")
                + unknown_type,
            ),
            (line_index, None),
        ]
    )
    if replacement is None:
        return header[:position]
    return [*header[:position], replacement, *header[position + 1 :], *body]


def _generate_uploads(rng: Random) -> list[tuple]:
    layouts = {name: _generate_layout(rng) for name in ["t", "T", "u_1", "v", "w", "x"]}
    rows = []
    for upload_id in rng.sample(range(-50, 5000), 500):
        name = rng.choice(list(layouts))
        dialect = rng.choice([None, "standard", "pipe", "tab", "PIPE"])
        delimiters = DIALECT_DELIMITERS.get(dialect, DIALECT_DELIMITERS["standard"])
        layout = layouts[name] if rng.random() < 0.7 else _generate_layout(rng)
        terminators = [
            delimiters[1] + line_break for line_break in ["\n", "\n", "\r\n", ""]
        ]
        content = "".join(
            r + rng.choice(terminators)
            for r in _generate_records(rng, layout, delimiters)
        ).encode()
        if rng.random() < 0.2:
            content = content.rstrip(b"\r\n").removesuffix(delimiters[1].encode())
        if rng.random() < 0.05:
            offset = rng.randint(0, len(content))
            content = (
                content[:offset] + rng.choice(INVALID_UTF8_SAMPLES) + content[offset:]
            )
        if rng.random() < 0.04:
            name = rng.choice([*BAD_FILE_NAMES, "t\n"])
        if rows and rng.random() < 0.08:
            _, name, dialect, _, content = rng.choice(rows[:9])
        delay = timedelta(
            hours=rng.randint(-30, 30), microseconds=rng.choice([0, 1, 2500])
        )
        rows.append((upload_id, name, dialect, START_TIME + delay, content))
    return rows


def _generate_deliveries(rng: Random) -> dict[str, list[tuple]]:
    layouts = KNOWN_TABLES | {
        name: _generate_layout(rng) for name in ["Artist", "other"]
    }
    files, records = [], []
    file_ids = iter(rng.sample(range(-20, 900), 200))
    for delivery_id in range(5, 21):
        for name in [*layouts, BAD_FILE_NAMES[delivery_id % len(BAD_FILE_NAMES)]]:
            file_id = next(file_ids)
            day_offset = delivery_id - 15 + rng.choice([0, 0, 0, 1, 3])
            files.append(
                (file_id, delivery_id, name, START_TIME + timedelta(days=day_offset))
            )
            layout = layouts.get(name.partition("_2024")[0], layouts["other"])
            mode = "FULL" if delivery_id in (6, 7, 12) else None
            for index, text in enumerate(
                _generate_records(rng, layout, DIALECT_DELIMITERS["standard"], mode)
            ):
                records.append(((index - 2) * 2**40 + file_id, file_id, text))
    return {"feed_files": files, "feed_records": records}


def _generate_catalog(rng: Random) -> dict[str, list[tuple]]:
    def make_name() -> str | None:
        return (
            rng.choice(NAME_SAMPLES) if rng.random() < 0.4 else f"n{rng.randrange(300)}"
        )

    def make_flag() -> int | None:
        return rng.choice([1, 1, 1, 1, 0, 0, None, 2])

    def make_artist(artist_id: int | None) -> tuple:
        return (
            artist_id,
            make_name(),
            make_flag(),
            rng.choice([None, "", *[f"u{rng.randrange(400)}"] * 4]),
        )

    def make_genre(genre_id: int | None) -> tuple:
        return (
            genre_id,
            rng.choice([None, 9999, *rng.sample(range(80), 8)]),
            make_name(),
        )

    chain = [(100 + i, 99 + i if i else None, make_name()) for i in range(130)]
    cycle = [(300 + i, 300 + (i + 1) % 21, make_name()) for i in range(21)]
    leaves = [
        (400 + i, rng.choice([100, 105, 305, 1]), make_name()) for i in range(500)
    ]
    disconnected = [
        (-1, -1, "self"),
        (-2, -1, None),
        (-3, None, None),
        (-4, -3, None),
        (-5, 9999, None),
    ]
    genres = [*map(make_genre, range(60)), *chain, *cycle, *leaves, *disconnected]
    genre_ids = [row[0] for row in genres]
    skewed_genre_ids = (
        [105] * 300 + rng.choices(range(70), k=300) + rng.choices(genre_ids, k=300)
    )
    links = [
        (genre_id, rng.randint(-9, 230), make_flag()) for genre_id in skewed_genre_ids
    ]
    hot_key_links = [
        (genre_id, artist_id, 0)
        for artist_id in (500, 501)
        for genre_id in rng.sample(genre_ids, 600)
    ]
    artists = [
        *map(make_artist, range(-5, 220)),
        (500, "hub", 1, None),
        (501, "hub", 1, None),
    ]
    return {
        "artist": artists,
        "genre": genres,
        "genre_artist": links + links[:40] + hot_key_links,
        "artist_delta": _staged(rng, lambda n: make_artist(n and n + 180)),
        "genre_delta": _staged(rng, make_genre),
        "genre_artist_delta": _staged(
            rng, lambda n: (n, rng.randint(1, 4), make_flag())
        ),
    }


def _staged(rng: Random, make_row) -> list[tuple]:
    rows = []
    for delivery_id in range(-2, 8):
        batch = [make_row(key) for key in rng.sample(range(1, 80), 25)]
        batch += {1: [make_row(None)], 4: batch[:1]}.get(delivery_id, [])
        for row in batch:
            arrived_at = START_TIME + timedelta(
                days=delivery_id + rng.choice([0, 0, 1, 4])
            )
            rows.append((len(rows), delivery_id, *row, arrived_at))
    return rows
