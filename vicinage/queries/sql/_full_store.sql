-- full_store: the four collections of a store that holds all stored vectors.
full_store(collection, column_names, rows_before) AS (VALUES
    ('words', 'word,language,embedding', (SELECT count(*) FROM word_vectors)),
    ('definitions', 'word,language,embedding', (SELECT count(*) FROM definition_vectors)),
    ('articles', 'pageid,embedding', (SELECT count(*) FROM article_vectors)),
    ('cards', 'uuid,name,base_embedding,full_embedding', (SELECT count(*) FROM card_vectors))
)
