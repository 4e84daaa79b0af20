"""Expected results for jobs on small uploaded files, computed one file at a time."""

from __future__ import annotations

from collections import Counter

from tests.support.sequential import (
    INVALID,
    ReferenceLoader,
    max_length,
    parse_value,
    spark_type,
)


def readable(files):
    return [file for file in files if not file.faults]


def feed_record_scan(files):
    for file in files:
        for record_number, text in enumerate(file.records or [], 1):
            yield file.file_id, record_number, text


def feed_encoding_audit(files):
    for file in files:
        for record_number, (offset, record_bytes) in enumerate(file.pieces, 1):
            if record_bytes.decode(errors="ignore").encode() != record_bytes:
                yield file.file_id, record_number, offset, len(record_bytes)


def feed_header_catalog(files):
    for file in readable(files):
        header_fields = map("|".join, (file.columns, file.key, file.declared))
        yield file.file_id, file.name, len(file.columns), *header_fields, file.mode


def feed_header_audit(files):
    for file in files:
        yield file.file_id, not file.faults, ",".join(file.faults) or None


def feed_column_catalog(files):
    for file in files:
        if file.faults in ([], ["unknown_type"]):
            for ordinal, (name, declared_type) in enumerate(file.types.items(), 1):
                key_position = file.key.index(name) + 1 if name in file.key else None
                resolved_type = spark_type(declared_type), max_length(declared_type)
                yield file.file_id, ordinal, name, declared_type, *resolved_type, key_position


def feed_schema_drift(files):
    base_files = {}
    for file in readable(files):
        base = base_files.get(file.name)
        for name in file.types | base.types if base else []:
            old_type = base.types.get(name)
            new_type = file.types.get(name)
            drift_checks = {
                "added": old_type is None,
                "omitted": new_type is None,
                "retyped": old_type != new_type,
                "rekeyed": (name in file.key) != (name in base.key),
            }
            if changes := [
                change for change, detected in drift_checks.items() if detected
            ]:
                yield file.file_id, name, base.file_id, changes[0], old_type, new_type
        if file.is_full:
            base_files[file.name] = file


def feed_field_split(files):
    for file in readable(files):
        for record_number, row in file.rows.items():
            for name, text in row.items():
                yield file.file_id, record_number, name, text


def feed_inferred_types(files):
    for file in readable(files):
        for name, declared_type in file.types.items():
            fields = [row[name] for row in file.rows.values()]
            non_null_fields = [text for text in fields if text is not None]
            compatible_types = [
                data_type
                for data_type in ("BIGINT", "DOUBLE", "TEXT")
                if all(
                    parse_value(text, data_type) is not INVALID
                    for text in non_null_fields
                )
            ]
            inferred_type = spark_type(compatible_types[0]) if non_null_fields else None
            may_lose_zeros = spark_type(
                declared_type
            ) == "string" and inferred_type in ("bigint", "double")
            exceeds_double_precision = inferred_type == "bigint" and any(
                abs(int(text)) > 2**53 for text in non_null_fields
            )
            at_risk = may_lose_zeros or (exceeds_double_precision and None in fields)
            yield file.file_id, name, declared_type, inferred_type, at_risk


def feed_resent_files(files):
    seen = {}
    for file in files:
        file_ids = seen.setdefault((file.name, file.content), [])
        file_ids.append(file.file_id)
        if len(file_ids) > 1:
            yield file.file_id, file_ids[0], len(file_ids)


def load_routing(files):
    sequence_numbers, base_ids = Counter(), {}
    latest_full_ids = {
        file.name: file.file_id for file in readable(files) if file.is_full
    }
    for file in readable(files):
        sequence_numbers[file.name] += 1
        if file.is_full:
            base_ids[file.name] = file.file_id
        action = "replace" if file.is_full else "merge"
        base_id = base_ids.get(file.name)
        yield file.file_id, file.name, action, sequence_numbers[
            file.name
        ], base_id, base_id != latest_full_ids.get(file.name)


def load_ledger(files):
    loader = ReferenceLoader()
    for file in files:
        status, reason, inserted, matched = loader.apply(file)
        archive_path = f"{status}/{file.name}_{file.arrived_at:%Y%m%d%H%M%S.%f}"
        yield file.file_id, status, reason, inserted + matched, archive_path


def ingest_small_files(files):
    loader = ReferenceLoader().apply_all(files)
    for name in loader.tables:
        for row in loader.rows(name):
            yield name, *row.first, *row.last, sum(
                value is None for value in row.values.values()
            )


def stream_upload_checks(files):
    sizes_by_group = {}
    for file in files:
        group_key = file.arrived_at.date(), file.flaw or "sound"
        sizes_by_group.setdefault(group_key, []).append(len(file.content))
    for group_key, sizes in sizes_by_group.items():
        yield *group_key, len(sizes), sum(sizes)
