WITH RECURSIVE $stored,
$neighbour_pairs,
links AS MATERIALIZED (
    SELECT item_key, other_key FROM neighbours WHERE collection = 'cards' AND dst <= 0.5
), reached(uuid, kin) AS (
    SELECT item_key, item_key FROM usable WHERE collection = 'cards'
    UNION
    SELECT uuid, other_key FROM reached JOIN links ON item_key = kin
)
SELECT uuid, min(kin) AS family_uuid, count(*) OVER (PARTITION BY min(kin)) AS family_size
FROM reached GROUP BY uuid
