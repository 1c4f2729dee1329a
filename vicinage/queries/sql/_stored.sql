-- stored: the rows of all four collections. usable: those with a key and a vector.
stored AS (
    SELECT 'words' AS collection, word AS item_key, language AS detail,
           embedding::DOUBLE[] AS vector
    FROM word_vectors
    UNION ALL SELECT 'definitions', word, language, embedding::DOUBLE[] FROM definition_vectors
    UNION ALL SELECT 'articles', pageid, NULL, embedding::DOUBLE[] FROM article_vectors
    UNION ALL SELECT 'cards', uuid, name, base_embedding::DOUBLE[] FROM card_vectors
), usable AS (
    SELECT * FROM stored WHERE item_key IS NOT NULL AND vector IS NOT NULL
)
