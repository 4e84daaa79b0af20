WITH
-- include: uploaded_files
,
-- include: loaded_files
SELECT arrived_at::DATE AS arrival_day, coalesce(flaw, 'sound') AS verdict,
       count(*) AS file_count, sum(octet_length(content))::BIGINT AS byte_count
FROM flawed GROUP BY ALL
