WITH
-- include: delivered_files
SELECT record_id, file_id, split_part(record_text, '#', 1) AS kept_text,
       column_names[len(split(kept_text, chr(1)))] AS column_name,
       (len(fields) - len(split(kept_text, chr(1))))::INT AS fields_lost
FROM body WHERE instr(record_text, '#') > 1
