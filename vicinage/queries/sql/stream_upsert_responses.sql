WITH $answers,
$stored,
winners AS (
    SELECT * FROM answers ANTI JOIN faults USING (response_id)
    WHERE collection <> 'cards' AND item_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collection, item_key ORDER BY received_at DESC NULLS LAST, response_id DESC
    ) = 1
)
SELECT winners.collection, winners.item_key, response_id,
       if(stored.item_key IS NULL, 'insert', 'update') AS action, vector_1 AS embedding
FROM winners LEFT JOIN stored USING (collection, item_key)
