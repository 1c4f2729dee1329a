WITH $text_searches,
$stored,
best AS (
    SELECT search_id, pageid, embedding::DOUBLE[] AS page_vector
    FROM asked, article_vectors WHERE embedding IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY search_id ORDER BY round(list_distance(vector, page_vector), 6), pageid
    ) = 1
), pairs AS (
    SELECT search_id, pageid, collection, item_key AS word, detail AS language,
           list_distance(page_vector, vector) AS distance
    FROM best, stored WHERE collection IN ('words', 'definitions')
)
SELECT search_id, pageid, 'https://catalog.example/serie/' || coalesce(pageid, 'None') AS url,
       collection, row_number() OVER (
           PARTITION BY search_id, collection ORDER BY round(distance, 6), word, language
       )::INT AS rank,
       word, language, round(distance, 6) AS dst,
       format(
           '[{}] ({}) {}', coalesce(language, 'None'),
           coalesce(printf('%.3f', distance), 'None'), coalesce(word, 'None')
       ) AS label
FROM pairs QUALIFY rank <= 10
