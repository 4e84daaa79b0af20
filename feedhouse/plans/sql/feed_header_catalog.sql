WITH
-- include: uploaded_files
SELECT file_id AS upload_id,
       file_name,
       len(column_names)::INT AS column_count,
       array_to_string(column_names, '|') AS column_names,
       array_to_string(key_columns, '|') AS key_columns,
       array_to_string(declared_types, '|') AS declared_types,
       export_mode
FROM readable
