WITH
-- include: delivered_files
, counted AS (
    SELECT *, count(field_text) OVER (PARTITION BY file_name, column_name, field_text) AS times
    FROM cells
)
SELECT file_name, column_name, count(*) AS row_count, count(*) - count(field_text) AS null_count,
       count(*) FILTER (is_invalid) AS invalid_count,
       min(length(field_text))::INT AS min_length, max(length(field_text))::INT AS max_length,
       first(field_text ORDER BY times DESC, field_text) AS top_value,
       nullif(max(times), 0) AS top_count
FROM counted GROUP BY 1, 2
