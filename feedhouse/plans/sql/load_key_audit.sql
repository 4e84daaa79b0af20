WITH
-- include: delivered_files
SELECT min(record_id) AS first_record_id, file_id,
       if(has_null_key, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count, max(record_id) AS last_record_id
FROM keyed_rows WHERE NOT has_invalid_key
GROUP BY file_id, row_key, has_null_key HAVING has_null_key OR row_count > 1
