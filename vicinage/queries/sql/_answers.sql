-- answers: each response once, with its vectors. faults: what keeps it from being loaded.
documents_of_responses AS (
    SELECT DISTINCT ON (response_id) *, CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM model_responses
), answers AS MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(document, '/embeddings') = 'ARRAY'
                THEN json_array_length(document, '/embeddings') END::INT AS n_vectors,
           from_json(json_extract(document, '/embeddings/0'), '["FLOAT"]') AS vector_1,
           from_json(json_extract(document, '/embeddings/1'), '["FLOAT"]') AS vector_2,
           coalesce(collection IN ('words', 'definitions', 'articles', 'cards'), false) AS known,
           len(vector_1) = 1024
               AND len(list_filter(vector_1, lambda x: isfinite(x))) = 1024 AS first_is_usable
    FROM documents_of_responses
), answer_vectors AS (
    SELECT response_id, 'vector_1' AS field, vector_1 AS vector FROM answers WHERE known
    UNION ALL SELECT response_id, 'vector_2', vector_2 FROM answers WHERE collection = 'cards'
), faults AS (
    SELECT * FROM (
        SELECT response_id, 'collection' AS field, 'unknown' AS reason FROM answers WHERE NOT known
        UNION ALL
        SELECT response_id, 'item_key', CASE
            WHEN collection = 'articles' THEN if(length(item_key) > 5, 'too_long', NULL)
            WHEN collection <> 'cards' THEN if(length(item_key) > 30, 'too_long', NULL)
            WHEN item_key IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(item_key, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
                THEN 'malformed'
        END FROM answers WHERE known
        UNION ALL
        SELECT response_id, 'detail', 'too_long' FROM answers
        WHERE known AND collection <> 'articles'
          AND length(detail) > if(collection = 'cards', 800, 2)
        UNION ALL
        SELECT response_id, field, CASE
            WHEN vector IS NULL THEN 'missing'
            WHEN len(vector) <> 1024 THEN 'wrong_length'
            WHEN len(list_filter(vector, lambda x: isfinite(x))) < 1024 THEN 'bad_element'
        END FROM answer_vectors
    ) WHERE reason IS NOT NULL
)
