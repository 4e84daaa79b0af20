accepted_genres AS (
    SELECT * FROM genre_delta WHERE delivery_id IN (
        SELECT delivery_id FROM genre_delta GROUP BY 1 HAVING count(DISTINCT genre_id) = count(*))
)
