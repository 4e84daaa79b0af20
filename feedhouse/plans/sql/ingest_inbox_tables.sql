WITH
-- include: delivered_files
,
-- include: loaded_files
SELECT table_name, m.column_name, ordinal, m.spark_type, key_position IS NOT NULL AS is_key,
       max(count(*)) OVER (PARTITION BY table_name) AS row_count,
       row_count - count(typed_text) AS null_count,
       count(DISTINCT typed_text) AS distinct_count
FROM merged_cells m JOIN declarations d ON d.file_id = base_id AND d.column_name = m.column_name
WHERE is_current GROUP BY 1, 2, 3, 4, 5
