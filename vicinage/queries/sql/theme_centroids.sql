WITH firsts AS (
    SELECT id AS pageid, theme FROM articles QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
), themed AS MATERIALIZED (
    SELECT pageid, theme, embedding::DOUBLE[] AS vector
    FROM article_vectors JOIN firsts USING (pageid)
    WHERE theme IS NOT NULL AND embedding IS NOT NULL
), means AS (
    SELECT theme, slot, avg(element) AS mean
    FROM (SELECT theme, unnest(vector) AS element, unnest(range(1024)) AS slot FROM themed)
    GROUP BY ALL
), measured AS (
    SELECT theme, pageid, centroid, round(list_distance(vector, centroid), 6) AS dst
    FROM themed
    JOIN (SELECT theme, list(mean ORDER BY slot) AS centroid FROM means GROUP BY ALL) USING (theme)
)
SELECT theme, count(*) AS members, any_value(centroid) AS centroid, avg(dst) AS mean_dst,
       first(pageid ORDER BY dst, pageid) AS typical_pageid
FROM measured GROUP BY theme
