WITH
-- include: artist_states
, cells AS (
    SELECT artist_id,
           delivery_id,
           unnest(['name', 'is_actual_artist', 'view_url']) AS column_name,
           unnest([name, is_actual_artist::TEXT, view_url]) AS cell
    FROM artist_states
)
SELECT artist_id,
       column_name,
       first(cell ORDER BY delivery_id NULLS FIRST) AS kept_value,
       last(cell ORDER BY delivery_id NULLS FIRST) AS current_value
FROM cells GROUP BY 1, 2 HAVING kept_value IS DISTINCT FROM current_value
