WITH
-- include: delivered_files
, invalid AS (
    SELECT record_id, arg_min(column_name, ordinal) AS column_name, count(*)::INT AS bad_columns
    FROM cells WHERE is_invalid GROUP BY 1
)
SELECT record_id, file_id, if(kind = 'wide', 'too_many_fields', 'bad_value') AS reason, column_name,
       coalesce(bad_columns, 0) AS bad_columns, record_text
FROM body LEFT JOIN invalid USING (record_id) WHERE kind = 'wide' OR bad_columns > 0
