WITH $answers,
$vector_searches,
fresh AS MATERIALIZED (
    SELECT item_key AS pageid, vector_1 AS embedding FROM answers
    WHERE collection = 'articles' AND length(item_key) <= 5 AND first_is_usable
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY response_id DESC) = 1
), upserted AS MATERIALIZED (
    FROM fresh UNION ALL FROM article_vectors ANTI JOIN fresh USING (pageid)
), stages AS (
    SELECT 1 AS stage, * FROM article_vectors
    UNION ALL SELECT 2, * FROM upserted
    UNION ALL SELECT 3, * FROM upserted WHERE pageid IN (SELECT id FROM articles)
    UNION ALL SELECT 4, * FROM fresh
), pairs AS (
    SELECT stage, search_id, pageid, stored_rows,
           round(list_distance(vector, embedding::DOUBLE[]), 6) AS dst
    FROM asked, (SELECT *, count(*) OVER (PARTITION BY stage) AS stored_rows FROM stages)
)
SELECT stage, search_id,
       row_number() OVER (PARTITION BY stage, search_id ORDER BY dst, pageid)::INT AS rank,
       pageid, dst, stored_rows
FROM pairs QUALIFY rank <= 5
