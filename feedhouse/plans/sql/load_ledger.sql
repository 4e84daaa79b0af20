WITH
-- include: uploaded_files
,
-- include: loaded_files
SELECT file_id AS upload_id, status, reason, if(reason IS NULL, row_count, 0) AS rows_loaded,
       status || '/' || file_name || strftime(arrived_at, '_%Y%m%d%H%M%S.%f') AS archive_path
FROM outcomes
