WITH vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), pairs AS (
    SELECT own.vec_id, doc_id, lang, source,
           round(list_distance(own.vector, other.vector), 6) AS dst
    FROM vectors AS own, vectors AS other JOIN documents ON doc_id = other.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY dst, doc_id)::INT AS rank,
       doc_id, lang, source, dst
FROM pairs QUALIFY rank <= 5
