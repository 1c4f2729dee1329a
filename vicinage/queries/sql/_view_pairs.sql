-- pairs: every usable search with every card view that has a vector, and their rounded distance.
$vector_searches,
$card_views,
pairs AS (
    SELECT asked.* EXCLUDE (vector), view, uuid, has_both,
           round(list_distance(asked.vector, card_views.vector), 6) AS dst
    FROM asked, card_views WHERE card_views.vector IS NOT NULL
)
