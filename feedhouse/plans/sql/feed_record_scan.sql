WITH
-- include: uploaded_files
SELECT file_id AS upload_id, record_id AS record_no, record_text FROM records
