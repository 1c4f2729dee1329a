WITH $stored,
$source_rows,
backed AS (
    SELECT collection, identity AS item_key FROM source_rows
    WHERE selected AND collection <> 'cards'
    UNION SELECT 'cards', uuid FROM cards
)
SELECT collection, item_key FROM stored ANTI JOIN backed USING (collection, item_key)
