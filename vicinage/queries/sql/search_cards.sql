WITH $text_searches,
$card_views,
pairs AS (
    SELECT search_id, max_hits, view, uuid, row_no, cards.name, text,
           list_distance(asked.vector, card_views.vector) AS distance
    FROM asked, card_views JOIN cards USING (uuid)
)
SELECT search_id, view, row_number() OVER (
           PARTITION BY search_id, view ORDER BY round(distance, 6), uuid, row_no
       )::INT AS rank,
       uuid, name, text, round(distance, 6) AS dst,
       format(
           '[{}] {}: {}', coalesce(printf('%.3f', distance), 'None'),
           coalesce(name, 'None'), coalesce(text, 'None')
       ) AS label
FROM pairs QUALIFY rank <= max_hits
