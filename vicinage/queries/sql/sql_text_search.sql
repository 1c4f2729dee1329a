WITH $text_searches,
pairs AS (
    SELECT search_id, max_hits, pageid, round(list_distance(vector, embedding::DOUBLE[]), 6) AS dst
    FROM asked, article_vectors
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY dst, pageid)::INT AS rank,
       pageid, dst
FROM pairs QUALIFY rank <= max_hits
