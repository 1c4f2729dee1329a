WITH prompts AS (
    SELECT array_to_string(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'), ' ') AS prompt,
           count(DISTINCT request_id) AS requests
    FROM search_requests WHERE collection = 'articles' AND prompt <> '' GROUP BY prompt
),
$embedded,
best AS (
    SELECT prompt, pageid AS best_pageid,
           round(list_distance(vector::DOUBLE[], embedding::DOUBLE[]), 6) AS dst
    FROM embedded, article_vectors WHERE pageid IS NOT NULL AND embedding IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prompt ORDER BY dst, pageid) = 1
)
SELECT prompt AS phrase, requests, best_pageid, dst FROM prompts LEFT JOIN best USING (prompt)
