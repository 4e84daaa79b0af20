"""Expected results for jobs on large delivery files, computed one file at a time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import pairwise

from feedhouse import COMMON_NULL_WORDS
from tests.support.expected_uploads import readable
from tests.support.sequential import (
    INVALID,
    ReferenceLoader,
    sort_by_arrival,
    spark_type,
)

ARTIST_COLUMNS = ["artist_id", "name", "is_actual_artist", "view_url"]
GENRE_ARTIST_COLUMNS = ["genre_id", "artist_id", "is_primary"]
PRICE_COLUMNS = {
    "release_id": "bigint",
    "storefront_code": "string",
    "retail_price": "decimal(9,3)",
    "is_preorder": "boolean",
    "available_on": "date",
    "changed_at": "timestamp_ntz",
    "catalog_no": "bigint",
    "popularity": "double",
}


def group_fields_by_column(files):
    """Group the raw text and parsed value of every field by (file name, column name)."""
    fields_by_column = {}
    for file in readable(files):
        for record_id, row in file.rows.items():
            for name, text in row.items():
                fields_by_column.setdefault((file.name, name), []).append(
                    (text, file.values[record_id][name])
                )
    return fields_by_column


def _select_values(values, columns):
    return [values[name] for name in columns]


def _select_price_values(file, values, columns):
    matching_columns = {
        name
        for name in file.types
        if spark_type(file.types[name]) == PRICE_COLUMNS.get(name)
    }
    return [values[name] if name in matching_columns else None for name in columns]


def _get_valid_full_exports(files):
    return [file for file in files if not file.flaw and file.is_full]


def load_row_counts(files):
    for file in readable(files):
        blank_count = sum(text == "" for _, text in file.body)
        comment_count = len(file.body) - blank_count - len(file.data)
        short_count = sum(len(fields) < len(file.columns) for *_, fields in file.data)
        row_count = len(file.rows)
        wide_count = len(file.data) - len(file.rows)
        yield file.file_id, len(
            file.records
        ), blank_count, comment_count, wide_count, row_count, short_count, row_count == 0


def feed_skip_comments(files):
    for file in readable(files):
        for record_id, text, fields in file.data:
            yield record_id, file.file_id, len(fields), len(file.columns), text


def feed_drop_wide_rows(files):
    for record_id, file_id, field_count, column_count, text in feed_skip_comments(
        files
    ):
        if field_count <= column_count:
            yield record_id, file_id, text


def feed_pad_short_rows(files):
    for file in readable(files):
        for record_id, _, fields in file.data:
            if missing_columns := file.columns[len(fields) :]:
                yield record_id, file.file_id, len(fields), "|".join(missing_columns)


def feed_inline_comments(files):
    for file in readable(files):
        for record_id, text in file.body:
            prefix, comment_mark, comment = text.partition("#")
            if prefix and comment_mark:
                column = dict(enumerate(file.columns)).get(prefix.count("\x01"))
                yield record_id, file.file_id, prefix, column, comment.count("\x01")


def feed_null_tokens(files):
    for file in readable(files):
        for name in file.columns:
            fields = [row[name] for row in file.rows.values()]
            empty_count = fields.count(None)
            null_token_count = sum(text in COMMON_NULL_WORDS for text in fields)
            yield file.file_id, name, empty_count, null_token_count, len(
                fields
            ) - empty_count - null_token_count


def feed_rejects(files):
    for file in readable(files):
        for record_id, text, _ in file.data:
            if record_id not in file.rows:
                yield record_id, file.file_id, "too_many_fields", None, 0, text
            elif invalid_columns := [
                name
                for name, value in file.values[record_id].items()
                if value is INVALID
            ]:
                yield record_id, file.file_id, "bad_value", invalid_columns[0], len(
                    invalid_columns
                ), text


def feed_typed_rows(files):
    for file in readable(files):
        for record_id, values in file.values.items():
            if file.name == "release_price" and INVALID not in values.values():
                yield record_id, file.file_id, *_select_price_values(
                    file, values, PRICE_COLUMNS
                )


def load_key_audit(files):
    for file in readable(files):
        record_ids_by_key = {}
        for record_id, values in file.values.items():
            record_ids_by_key.setdefault(file.key_of(values), []).append(record_id)
        for key, record_ids in record_ids_by_key.items():
            if INVALID not in key and (None in key or len(record_ids) > 1):
                violation = "null_key" if None in key else "repeated_key"
                yield min(record_ids), file.file_id, violation, len(record_ids), max(
                    record_ids
                )


def feed_column_profile(files):
    for group_key, fields in group_fields_by_column(files).items():
        value_counts = Counter(text for text, _ in fields if text is not None)
        lengths = [len(text) for text in value_counts] or [None]
        most_common = min(
            value_counts.items(),
            key=lambda item: (-item[1], item[0]),
            default=(None, None),
        )
        null_count = len(fields) - value_counts.total()
        invalid_count = sum(value is INVALID for _, value in fields)
        yield *group_key, len(fields), null_count, invalid_count, min(lengths), max(
            lengths
        ), *most_common


def feed_snapshot_diff(files):
    exports = [file for file in _get_valid_full_exports(files) if file.name == "artist"]
    for previous, current in pairwise(exports):
        old, new = (
            {row["artist_id"]: row for row in f.values.values()}
            for f in (previous, current)
        )
        for key in old | new:
            if key not in old or key not in new:
                yield current.file_id, key, "added" if key in new else "removed", None
            elif changed_columns := [
                name for name in ARTIST_COLUMNS if old[key][name] != new[key][name]
            ]:
                yield current.file_id, key, "changed", ",".join(changed_columns)


def feed_full_reconcile(files):
    loader = ReferenceLoader()
    for file in files:
        old = loader.tables.get(file.name)
        loader.apply(file)
        new = loader.tables.get(file.name)
        if old is None or new is old:
            continue
        old_key, new_key = (
            {c: base.types[c] for c in base.key} for base in (old.base, file)
        )
        if old_key == new_key:
            common_columns = [
                name for name, _ in file.types.items() & old.base.types.items()
            ]
            matched_keys = old.rows.keys() & new.rows.keys()
            unchanged_count = sum(
                _select_values(old.rows[key].values, common_columns)
                == _select_values(new.rows[key].values, common_columns)
                for key in matched_keys
            )
            unmatched_counts = len(old.rows) - len(matched_keys), len(new.rows) - len(
                matched_keys
            )
            yield file.file_id, file.name, *unmatched_counts, len(
                matched_keys
            ) - unchanged_count, unchanged_count


def feed_manifest(files):
    for file in files:
        yield f"{file.delivery_id}/{file.name}", file.delivery_id, file.name, len(
            file.content
        )


def load_full_replace(files):
    for row in (
        ReferenceLoader().apply_all(_get_valid_full_exports(files)).rows("artist")
    ):
        yield *_select_values(row.values, ARTIST_COLUMNS), row.first[0]


def load_incremental_merge(files):
    for row in ReferenceLoader().apply_all(files).rows("artist"):
        yield _select_values(row.values, ARTIST_COLUMNS)


def load_insert_only(files):
    for row in ReferenceLoader(update=False).apply_all(files).rows("genre_artist"):
        yield *_select_values(row.values, GENRE_ARTIST_COLUMNS), row.first[0]


def _apply_lossy_parsing(file):
    def strip_comments_and_null_tokens(text):
        fields = text.partition("#")[0].split("\x01")
        # Fall back to a separator so a record with only a null token does not become blank.
        return (
            "\x01".join("" if f in COMMON_NULL_WORDS else f for f in fields) or "\x01"
        )

    records = [
        *file.records[:4],
        *(strip_comments_and_null_tokens(text) for _, text, _ in file.data),
    ]
    return replace(
        file, content="".join(f"{r}\x02\n" for r in records).encode(), record_ids=None
    )


def load_legacy_rules(files):
    for row in (
        ReferenceLoader(update=False)
        .apply_all(map(_apply_lossy_parsing, files))
        .rows("artist")
    ):
        yield _select_values(row.values, ARTIST_COLUMNS)


def load_replay(files):
    loader = ReferenceLoader().apply_all(files)
    columns = [
        "release_id",
        "storefront_code",
        "retail_price",
        "is_preorder",
        "changed_at",
    ]
    for row in loader.rows("release_price"):
        base = loader.tables["release_price"].base
        yield *_select_price_values(base, row.values, columns), row.first[0], row.last[
            0
        ]


def load_table_as_of(files):
    files_before_cutoff = [
        file for file in files if file.arrived_at < datetime(2024, 3, 8, 6)
    ]
    for row in ReferenceLoader().apply_all(files_before_cutoff).rows("genre_artist"):
        yield *_select_values(row.values, GENRE_ARTIST_COLUMNS), row.last[0]


def load_database_replace(files):
    for row in (
        ReferenceLoader().apply_all(_get_valid_full_exports(files)).rows("genre_artist")
    ):
        yield _select_values(row.values, GENRE_ARTIST_COLUMNS)


def ingest_inbox(files):
    loader = ReferenceLoader()
    for file in files:
        yield file.file_id, file.name, *loader.apply(file)


def stream_inbox(files):
    loader = ReferenceLoader(refuse_stale=True)
    for file in sort_by_arrival(files):
        yield file.file_id, file.name, *loader.apply(file)


def ingest_inbox_tables(files):
    for name, table in ReferenceLoader().apply_all(files).tables.items():
        for ordinal, (column, declared_type) in enumerate(table.base.types.items(), 1):
            values = [row.values[column] for row in table.rows.values()]
            counts = len(values), values.count(None), len(set(values) - {None})
            yield name, column, ordinal, spark_type(
                declared_type
            ), column in table.base.key, *counts


def ingest_restart(files):
    loader = ReferenceLoader()
    loaded_files = [file for file in files if loader.apply(file)[0] == "finished"]
    for name, file_count in Counter(file.name for file in files).items():
        delivery_ids = [file.delivery_id for file in loaded_files if file.name == name]
        state = max(delivery_ids, default=None), len(loader.rows(name)) or None
        yield name, len(delivery_ids), file_count - len(delivery_ids), *state


def ingest_refeed_failed(files):
    loader = ReferenceLoader()
    failure_reasons = [loader.apply(file)[1] for file in files]
    for file, failure_reason in zip(files, failure_reasons):
        if failure_reason:
            retry_file = replace(
                file, name=re.sub(r"_[0-9]{14}\.[0-9]{6}\Z", "", file.name)
            )
            yield file.file_id, retry_file.name, failure_reason, *loader.apply(
                retry_file
            )[1:]


def feed_to_parent_genre_report(files):
    loader = ReferenceLoader().apply_all(files)
    artists = {row.values["artist_id"]: row.values for row in loader.rows("artist")}
    genres = {row.values["genre_id"]: row.values for row in loader.rows("genre")}
    for row in loader.rows("genre_artist"):
        artist = artists.get(row.values["artist_id"])
        genre = genres.get(row.values["genre_id"])
        parent = genre and genres.get(genre["parent_id"])
        if (
            parent
            and artist
            and row.values["is_primary"] == artist["is_actual_artist"] == 1
        ):
            yield parent["name"], genre["name"], artist["name"], artist["view_url"]
