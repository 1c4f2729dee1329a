WITH $stored,
$neighbour_pairs
SELECT item_key AS uuid, place AS rank, other_key AS neighbour_uuid,
       other_detail AS neighbour_name, dst
FROM neighbours WHERE collection = 'cards' AND place <= 5
