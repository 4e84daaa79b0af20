WITH
-- include: uploaded_files
SELECT file_id AS upload_id,
       file_name AS table_name,
       if(is_full, 'replace', 'merge') AS load_action,
       row_number() OVER so_far AS turn,
       last_value(if(is_full, file_id, NULL) IGNORE NULLS) OVER so_far AS base_upload_id,
       count_if(is_full) OVER so_far < count_if(is_full) OVER (PARTITION BY file_name) AS superseded
FROM readable
WINDOW so_far AS (PARTITION BY file_name ORDER BY readable.turn)
