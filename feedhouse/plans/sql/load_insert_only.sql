WITH
-- include: delivered_files
,
-- include: loaded_files
SELECT DISTINCT ON (row_key)
       row_key[2]::BIGINT AS genre_id, row_key[1]::BIGINT AS artist_id,
       typed_text::INT AS is_primary, file_id
FROM applied_rows LEFT JOIN (FROM cells WHERE column_name = 'is_primary') USING (file_id, record_id)
WHERE table_name = 'genre_artist' AND is_current
ORDER BY turn
