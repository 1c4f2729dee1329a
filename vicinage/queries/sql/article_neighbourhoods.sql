WITH RECURSIVE $search_pairs,
$neighbour_pairs,
links AS MATERIALIZED (
    SELECT item_key, other_key FROM neighbours WHERE collection = 'articles' AND place <= 5
), starts AS MATERIALIZED (
    SELECT search_id, first(item_key ORDER BY dst, item_key) AS pageid
    FROM pairs WHERE collection = 'articles' GROUP BY search_id
), reached(search_id, pageid, hops) AS (
    SELECT search_id, pageid, 0 FROM starts
    UNION
    SELECT search_id, other_key, hops + 1 FROM reached JOIN links ON item_key = pageid
    WHERE hops < 4
)
SELECT search_id, pageid, min(hops) AS hops FROM reached GROUP BY ALL
