WITH prompts AS (
    SELECT id, row_no, content AS prompt FROM articles ANTI JOIN article_vectors ON id = pageid
    WHERE length(id) <= 5 QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
),
$embedded
SELECT id AS pageid, row_no, vector AS embedding FROM prompts LEFT JOIN embedded USING (prompt)
