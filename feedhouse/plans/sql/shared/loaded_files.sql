-- From parsed files: each file's outcome and base, and the rows of the files that are applied.
flawed AS (
    SELECT audited.*, export_mode = 'FULL' AS is_full, row_count,
           list_zip(column_names, declared_types) AS layout,
           list_sort(list_distinct(key_columns)) AS key_set,
           CASE WHEN faults = 'bad_encoding' THEN faults WHEN faults != '' THEN 'bad_header'
                WHEN has_invalid THEN 'bad_values' WHEN row_count IS NULL THEN 'no_records'
                WHEN key_count < row_count THEN 'bad_key' END AS flaw
    FROM audited LEFT JOIN (
        SELECT file_id, bool_or(has_invalid) AS has_invalid, count(*) AS row_count,
               count(DISTINCT row_key) FILTER (NOT has_null_key) AS key_count
        FROM keyed_rows GROUP BY 1) USING (file_id)
),
exports AS (
    SELECT *, lead(file_id) OVER (PARTITION BY file_name ORDER BY turn) AS next_id
    FROM flawed WHERE flaw IS NULL AND is_full
),
outcomes AS (
    SELECT f.*, base.file_id AS base_id, base.next_id IS NULL AS is_current,
           CASE WHEN f.flaw IS NOT NULL THEN f.flaw WHEN base_id IS NULL THEN 'no_base_table'
                WHEN f.key_set != base.key_set OR NOT list_has_all(base.layout, f.layout)
                THEN 'schema_mismatch' END AS reason,
           if(reason IS NULL, 'finished', 'failed') AS status
    FROM flawed f
    ASOF LEFT JOIN exports base ON f.file_name = base.file_name AND f.turn >= base.turn
),
applied_rows AS (
    SELECT file_id, record_id, row_key, file_name AS table_name, turn, base_id, is_current
    FROM keyed_rows JOIN outcomes USING (file_id) WHERE reason IS NULL
),
-- Each table as it stands at the end of each base's life. A column never carried has no row.
merged_cells AS (
    SELECT table_name, base_id, is_current, row_key, column_name, declared_type, spark_type,
           last(typed_text ORDER BY turn) AS typed_text
    FROM applied_rows JOIN cells USING (file_id, record_id) GROUP BY ALL
)
