WITH
-- include: delivered_files
,
-- include: loaded_files
SELECT row_key[1]::BIGINT AS artist_id,
       max(typed_text) FILTER (column_name = 'name') AS name,
       (max(typed_text) FILTER (column_name = 'is_actual_artist'))::INT AS is_actual_artist,
       max(typed_text) FILTER (column_name = 'view_url') AS view_url
FROM merged_cells WHERE table_name = 'artist' AND is_current GROUP BY row_key
