WITH prompts AS (SELECT row_no, content AS prompt FROM articles),
$embedded
SELECT row_no, vector AS embedding FROM prompts LEFT JOIN embedded USING (prompt)
