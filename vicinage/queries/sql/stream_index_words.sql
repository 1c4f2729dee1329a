WITH prompts AS (
    SELECT lemme AS prompt FROM lexicon_entries ANTI JOIN word_vectors ON word = lemme
    WHERE cgram = 'NOM' AND nombre = 's' AND length(lemme) <= 30
),
$embedded
SELECT prompt AS word, 'fr' AS language, vector AS embedding FROM embedded
