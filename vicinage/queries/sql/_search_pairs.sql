-- pairs: every usable search with every usable stored row, and their rounded distance.
$vector_searches,
$stored,
pairs AS (
    SELECT search_id, collection, item_key,
           round(list_distance(asked.vector, usable.vector), 6) AS dst
    FROM asked, usable
)
