WITH $answers,
$stored,
fresh AS MATERIALIZED (SELECT * FROM answers WHERE first_is_usable),
measured AS (
    SELECT collection, model, list_distance(vector_1::DOUBLE[], vector) AS dst
    FROM fresh JOIN usable USING (collection, item_key)
)
SELECT collection, model, count(*) AS pairs, count(*) FILTER (dst > 0.3) AS moved,
       avg(dst) AS mean_dst, max(dst) AS max_dst
FROM measured GROUP BY ALL
