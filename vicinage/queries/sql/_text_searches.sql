-- asked: the saved searches that have a text, with that text's embedding as vector.
prompts AS (SELECT text AS prompt FROM saved_searches),
$embedded,
asked AS (
    SELECT search_id, collection, coalesce(max_hits, 5) AS max_hits, vector::DOUBLE[] AS vector
    FROM saved_searches JOIN embedded ON prompt = text
)
