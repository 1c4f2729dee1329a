WITH prompts AS (
    SELECT word, word || ': ' || coalesce(definition, '') AS prompt
    FROM dictionary_entries WHERE pos = 'n.' AND length(word) <= 30
    QUALIFY line_no = min(line_no) OVER (PARTITION BY word)
),
$embedded
SELECT word, 'en' AS language,
       coalesce(word IN (SELECT word FROM definition_vectors), false) AS was_stored,
       vector AS embedding
FROM prompts JOIN embedded USING (prompt)
