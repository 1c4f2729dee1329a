WITH asked AS MATERIALIZED (
    SELECT search_id,
           from_json(CASE WHEN json_valid(vector_text) THEN vector_text END, '["FLOAT"]') AS vector
    FROM saved_searches
    WHERE len(vector) = 1024 AND len(list_filter(vector, lambda x: isfinite(x))) = 1024
), pairs AS (
    SELECT search_id, uuid,
           round(list_distance(vector::DOUBLE[], base_embedding::DOUBLE[]), 6) AS dst
    FROM asked, card_vectors
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY dst, uuid, row_no)::INT AS rank,
       name, text
FROM pairs JOIN cards USING (uuid) QUALIFY rank <= 10
