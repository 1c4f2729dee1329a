-- From usable: tags, each article's ten nearest words and ten nearest definitions.
tags AS (
    SELECT pageid, collection,
           row_number() OVER (PARTITION BY pageid, collection ORDER BY dst, word)::INT AS rank,
           word, language, dst
    FROM (
        SELECT page.item_key AS pageid, term.collection, term.item_key AS word,
               term.detail AS language, round(list_distance(page.vector, term.vector), 6) AS dst
        FROM usable AS page, usable AS term
        WHERE page.collection = 'articles' AND term.collection IN ('words', 'definitions')
    )
    QUALIFY rank <= 10
)
