WITH
-- include: uploaded_files
SELECT file_id AS upload_id, faults = '' AS is_valid, nullif(faults, '') AS faults FROM audited
