SELECT collection, column_names, split_part(column_names, ',', 1) AS key_column,
       1024 AS dimension, rows_before, coalesce(rows_before, 0) AS rows_after
FROM (VALUES
    ('words', 'word,language,embedding', (SELECT count(*) FROM word_vectors)),
    ('definitions', 'word,language,embedding', NULL),
    ('articles', 'pageid,embedding', NULL),
    ('cards', 'uuid,name,base_embedding,full_embedding', (SELECT count(*) FROM card_vectors))
) AS tables(collection, column_names, rows_before)
