WITH $stored
SELECT item_key AS word, detail AS language, collection AS origin,
       count(*) OVER (PARTITION BY item_key) > 1 AS clashed,
       sqrt(list_dot_product(vector, vector)) AS vector_length
FROM stored WHERE collection IN ('words', 'definitions') AND item_key IS NOT NULL
QUALIFY collection = 'words' OR NOT clashed
