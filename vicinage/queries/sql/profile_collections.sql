WITH $stored,
all_vectors AS (
    SELECT collection, if(collection = 'cards', 'base_embedding', 'embedding') AS vector_column,
           item_key, vector
    FROM stored
    UNION ALL SELECT 'cards', 'full_embedding', uuid, full_embedding::DOUBLE[] FROM card_vectors
), measured AS (
    SELECT *, true AS present, sqrt(list_dot_product(vector, vector)) AS norm FROM all_vectors
)
SELECT collection, vector_column, count(present) AS row_count,
       row_count - count(item_key) AS null_keys, row_count - count(norm) AS null_vectors,
       count(*) FILTER (norm = 0) AS zero_vectors,
       count(*) FILTER (norm < 0.9 OR norm > 1.1) AS off_unit,
       min(norm) AS min_length, avg(norm) AS mean_length, max(norm) AS max_length
FROM (VALUES
    ('words', 'embedding'), ('definitions', 'embedding'), ('articles', 'embedding'),
    ('cards', 'base_embedding'), ('cards', 'full_embedding')
) AS wanted(collection, vector_column)
LEFT JOIN measured USING (collection, vector_column)
GROUP BY collection, vector_column
