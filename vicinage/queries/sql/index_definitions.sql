WITH $dictionary_records,
prompts AS (
    SELECT word, word || ': ' || definition AS prompt
    FROM dictionary_records ANTI JOIN definition_vectors USING (word)
    WHERE pos = 'n.' AND length(word) <= 30
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY file_id, record_no) = 1
),
$embedded
SELECT word, 'en' AS language, prompt, vector AS embedding FROM prompts JOIN embedded USING (prompt)
