WITH $vector_searches,
$stored,
products AS (
    SELECT search_id, item_key AS word, list_dot_product(asked.vector, usable.vector) AS product,
           sqrt(list_dot_product(asked.vector, asked.vector))
               * sqrt(list_dot_product(usable.vector, usable.vector)) AS lengths
    FROM asked, usable WHERE collection = 'definitions'
), scores AS (
    SELECT search_id, 'inner_product' AS metric, word, round(product, 6) AS score FROM products
    UNION ALL
    SELECT search_id, 'cosine', word, round(product / lengths, 6) FROM products WHERE lengths > 0
)
SELECT search_id, metric,
       row_number() OVER (PARTITION BY search_id, metric ORDER BY score DESC, word)::INT AS rank,
       word, score
FROM scores QUALIFY rank <= 5
