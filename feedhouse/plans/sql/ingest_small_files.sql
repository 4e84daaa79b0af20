WITH
-- include: uploaded_files
,
-- include: loaded_files
, filled AS (SELECT base_id, row_key, count(typed_text) AS filled FROM merged_cells GROUP BY ALL),
widths AS (SELECT file_id AS base_id, width FROM exports)
SELECT table_name,
       arg_min(file_id, turn) AS first_upload_id, arg_min(record_id, turn) AS first_record_no,
       arg_max(file_id, turn) AS last_upload_id, arg_max(record_id, turn) AS last_record_no,
       any_value(width - filled)::INT AS null_columns
FROM applied_rows JOIN filled USING (base_id, row_key) JOIN widths USING (base_id)
WHERE is_current GROUP BY table_name, row_key
