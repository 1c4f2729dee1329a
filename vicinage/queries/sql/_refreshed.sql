-- refreshed: the pages that are new or revised, with the embedding of their latest content.
latest AS (
    SELECT id, row_no, content,
           first_value(content) OVER (PARTITION BY id ORDER BY row_no) AS first_content,
           coalesce(id IN (SELECT pageid FROM article_vectors), false) AS is_stored
    FROM articles WHERE length(id) <= 5
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revised_at DESC NULLS LAST, row_no DESC) = 1
), prompts AS (
    SELECT *, content AS prompt FROM latest
    WHERE NOT is_stored OR content IS DISTINCT FROM first_content
),
$embedded,
refreshed AS (
    SELECT id AS pageid, if(is_stored, 'update', 'insert') AS action, row_no, vector AS embedding
    FROM prompts LEFT JOIN embedded USING (prompt)
)
