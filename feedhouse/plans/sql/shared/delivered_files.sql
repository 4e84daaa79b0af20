-- The large files in turn order, and their records.
files AS (
    SELECT *, delivery_id AS turn, chr(1) AS sep, '#' AS mark, true AS is_utf8 FROM feed_files
),
records AS (FROM feed_records),
-- include: parsed_files
