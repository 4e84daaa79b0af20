SELECT a.artist_id,
       count(above.genre_id) AS report_rows,
       count(DISTINCT l.genre_id) FILTER (is_primary = 1) AS main_genres,
       CASE WHEN count(l.genre_id) = 0 THEN 'no_links'
            WHEN main_genres = 0 THEN 'no_primary'
            WHEN count(main.genre_id) = 0 THEN 'missing_genre'
            WHEN report_rows = 0 THEN 'no_parent'
            WHEN count(DISTINCT l.genre_id) FILTER (above.genre_id IS NOT NULL) > 1
            THEN 'several_primaries'
            ELSE 'repeated_link' END AS cause
FROM artist a
LEFT JOIN genre_artist l USING (artist_id)
LEFT JOIN genre main ON main.genre_id = CASE WHEN is_primary = 1 THEN l.genre_id END
LEFT JOIN genre above ON above.genre_id = main.parent_id
WHERE is_actual_artist = 1
GROUP BY 1
HAVING report_rows != 1
