WITH staged AS (
    SELECT 'artist' AS table_name, delivery_id, artist_id::TEXT AS row_key FROM artist_delta
    UNION ALL
    SELECT 'genre', delivery_id, genre_id::TEXT FROM genre_delta
    UNION ALL
    SELECT 'genre_artist', delivery_id, genre_id || ',' || artist_id FROM genre_artist_delta
),
checks AS (
    SELECT table_name, delivery_id, count(DISTINCT row_key) = count(*) AS accepted
    FROM staged GROUP BY 1, 2
),
known AS (
    SELECT table_name, row_key, delivery_id AS since
    FROM staged JOIN checks USING (table_name, delivery_id) WHERE accepted
    UNION ALL
    SELECT 'artist', artist_id::TEXT, NULL FROM artist
    UNION ALL
    SELECT 'genre', genre_id::TEXT, NULL FROM genre
    UNION ALL
    SELECT 'genre_artist', genre_id || ',' || artist_id, NULL FROM genre_artist
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM known k
        WHERE k.table_name = s.table_name AND k.row_key = s.row_key
          AND (since IS NULL OR since < s.delivery_id)) AS is_known
    FROM staged s JOIN checks USING (table_name, delivery_id)
)
SELECT table_name,
       delivery_id,
       count(*) AS rows_staged,
       accepted,
       count(*) FILTER (accepted AND NOT is_known) AS rows_inserted,
       count(*) FILTER (accepted AND is_known) AS rows_matched
FROM judged GROUP BY ALL
