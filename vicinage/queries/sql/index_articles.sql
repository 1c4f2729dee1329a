WITH prompts AS (
    SELECT row_no, id, content AS prompt
    FROM articles ANTI JOIN article_vectors ON id = pageid
    WHERE id IS NULL OR length(id) <= 5
    QUALIFY id IS NULL OR row_no = min(row_no) OVER (PARTITION BY id)
),
$embedded
SELECT row_no, id AS pageid, vector AS embedding FROM prompts LEFT JOIN embedded USING (prompt)
