WITH
-- include: delivered_files
SELECT record_id, file_id, record_text FROM body WHERE kind = 'row'
