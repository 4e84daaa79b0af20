WITH
-- include: delivered_files
SELECT record_id, file_id, len(fields)::INT AS field_count,
       array_to_string(column_names[len(fields) + 1:], '|') AS padded_columns
FROM body WHERE kind = 'row' AND len(fields) < len(column_names)
