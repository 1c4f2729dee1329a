WITH $search_pairs,
nouns AS (
    SELECT word, first(definition ORDER BY line_no) AS definition, count(*) AS senses
    FROM dictionary_entries WHERE pos = 'n.' GROUP BY word
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY dst, word)::INT AS rank,
       word, definition, senses, dst
FROM pairs JOIN nouns ON word = item_key WHERE collection = 'definitions' QUALIFY rank <= 5
