WITH
-- include: delivered_files
SELECT record_id, file_id, len(fields)::INT AS field_count, len(column_names)::INT AS column_count,
       record_text
FROM body WHERE kind IN ('row', 'wide')
