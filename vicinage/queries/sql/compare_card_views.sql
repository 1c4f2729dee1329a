WITH $view_pairs,
listed AS (
    SELECT *, row_number() OVER (PARTITION BY search_id, view ORDER BY dst, uuid) AS place
    FROM pairs WHERE has_both QUALIFY place <= 10
), lists AS (
    SELECT search_id, view, list(uuid ORDER BY place) AS uuids, avg(dst) AS mean_dst
    FROM listed GROUP BY ALL
)
SELECT search_id, len(list_intersect(short.uuids, long.uuids))::INT AS shared,
       short.uuids[1] = long.uuids[1] AS same_first,
       short.mean_dst AS base_mean_dst, long.mean_dst AS full_mean_dst
FROM lists AS short JOIN lists AS long USING (search_id)
WHERE short.view = 'base' AND long.view = 'full'
