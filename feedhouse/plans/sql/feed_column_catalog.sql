WITH
-- include: uploaded_files
SELECT file_id AS upload_id, ordinal, column_name, declared_type, spark_type,
       if(spark_type = 'string', size, NULL)::BIGINT AS max_length, key_position
FROM declarations JOIN audited USING (file_id) WHERE faults IN ('', 'unknown_type')
