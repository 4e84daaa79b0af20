WITH
-- include: uploaded_files
SELECT file_id AS upload_id, record_id AS record_no, column_name, field_text FROM cells
