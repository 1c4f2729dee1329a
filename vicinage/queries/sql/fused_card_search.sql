WITH $view_pairs,
listed AS (
    SELECT *, row_number() OVER (PARTITION BY search_id, view ORDER BY dst, uuid)::INT AS place
    FROM pairs QUALIFY place <= 50
), fused AS (
    SELECT search_id, uuid, min(place) FILTER (view = 'base') AS base_rank,
           min(place) FILTER (view = 'full') AS full_rank, round(sum(1 / (60 + place)), 8) AS score
    FROM listed GROUP BY ALL
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY score DESC, uuid)::INT AS rank,
       uuid, base_rank, full_rank, score
FROM fused QUALIFY rank <= 10
