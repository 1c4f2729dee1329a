WITH $stored,
$neighbour_pairs
SELECT item_key AS uuid_a, other_key AS uuid_b, detail AS name_a, other_detail AS name_b, dst
FROM neighbours WHERE collection = 'cards' AND item_key < other_key AND dst <= 0.5
