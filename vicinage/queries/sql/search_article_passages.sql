WITH pages AS (
    SELECT id AS pageid, regexp_extract_all(content, '[^ \t\r\n]+') AS words FROM articles
    WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
), passages AS MATERIALIZED (
    SELECT pageid, (skipped // 96 + 1)::INT AS passage_no,
           array_to_string(words[skipped + 1:skipped + 128], ' ') AS passage
    FROM (SELECT *, unnest(range(0, len(words), 96)) AS skipped FROM pages)
    WHERE skipped = 0 OR skipped - 96 + 128 < len(words)
), prompts AS (SELECT passage AS prompt FROM passages UNION SELECT text FROM saved_searches),
$embedded,
nonzero AS MATERIALIZED (
    SELECT prompt, vector::DOUBLE[] AS vector FROM embedded
    WHERE list_min(vector) <> 0 OR list_max(vector) <> 0
), best AS (
    SELECT search_id, pageid, passage_no, passage,
           round(list_distance(asked.vector, stored.vector), 6) AS dst
    FROM saved_searches JOIN nonzero AS asked ON asked.prompt = text,
         passages JOIN nonzero AS stored ON stored.prompt = passage
    QUALIFY row_number() OVER (PARTITION BY search_id, pageid ORDER BY dst, passage_no) = 1
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY dst, pageid)::INT AS rank,
       pageid, passage_no, passage, dst
FROM best QUALIFY rank <= 5
