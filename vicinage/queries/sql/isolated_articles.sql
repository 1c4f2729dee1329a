WITH $stored,
$neighbour_pairs
SELECT item_key AS pageid, min(dst) AS nearest_dst, max(dst) AS reach_dst,
       row_number() OVER (ORDER BY max(dst) DESC, item_key) AS rank
FROM neighbours WHERE collection = 'articles' AND place <= 5 GROUP BY item_key
