SELECT upload_id,
       first(upload_id) OVER copies AS first_upload_id,
       row_number() OVER copies AS copy_no
FROM upload_files
WINDOW copies AS (PARTITION BY file_name, content ORDER BY arrived_at, upload_id)
QUALIFY copy_no > 1
