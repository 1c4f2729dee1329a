WITH prompts AS (SELECT DISTINCT collection, text AS prompt FROM search_requests),
$embedded,
$stored,
hits AS (
    SELECT *, row_number() OVER (PARTITION BY collection, text ORDER BY dst, item_key)::INT AS rank
    FROM (
        SELECT collection, prompt AS text, item_key,
               round(list_distance(embedded.vector::DOUBLE[], usable.vector), 6) AS dst
        FROM prompts JOIN embedded USING (prompt) JOIN usable USING (collection)
    )
)
SELECT DISTINCT request_id, rank, item_key, dst
FROM search_requests JOIN hits USING (collection, text) WHERE rank <= coalesce(max_hits, 5)
