-- asked: the saved searches whose own embedding is usable.
asked AS MATERIALIZED (
    SELECT search_id, coalesce(max_hits, 5) AS max_hits, card_type, max_mana,
           embedding::DOUBLE[] AS vector
    FROM saved_searches
    WHERE len(embedding) = 1024 AND len(list_filter(embedding, lambda x: isfinite(x))) = 1024
)
