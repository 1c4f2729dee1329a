-- source_rows: every row of the four sources. indexed: the identities that are stored.
source_rows AS (
    SELECT 'words' AS collection, lemme AS identity, cgram = 'NOM' AND nombre = 's' AS selected,
           30 AS longest, line_no AS position, lemme AS prompt
    FROM lexicon_entries
    UNION ALL
    SELECT 'definitions', word, pos = 'n.', 30, line_no, word || ': ' || coalesce(definition, '')
    FROM dictionary_entries
    UNION ALL SELECT 'articles', id, true, 5, row_no, content FROM articles
    UNION ALL
    SELECT 'cards', name, language = 'English' AND text <> '', 800, row_no, NULL FROM cards
), indexed AS (
    SELECT 'words' AS collection, word AS identity, true AS is_stored FROM word_vectors
    UNION SELECT 'definitions', word, true FROM definition_vectors
    UNION SELECT 'articles', pageid, true FROM article_vectors
    UNION SELECT 'cards', name, true FROM card_vectors
)
