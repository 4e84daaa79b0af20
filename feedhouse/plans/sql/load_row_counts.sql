WITH
-- include: delivered_files
SELECT file_id,
       4 + count(kind) AS record_count,
       count(*) FILTER (kind = 'blank') AS blank_count,
       count(*) FILTER (kind = 'comment') AS comment_count,
       count(*) FILTER (kind = 'wide') AS wide_count,
       count(*) FILTER (kind = 'row') AS row_count,
       count(*) FILTER (kind = 'row' AND len(fields) < len(body.column_names)) AS short_count,
       row_count = 0 AS is_empty
FROM readable LEFT JOIN body USING (file_id) GROUP BY 1
