WITH $answers,
$stored,
judged AS (
    SELECT response_id, collection, item_key,
           response_id NOT IN (SELECT response_id FROM faults) AS fits
    FROM answers WHERE known AND collection <> 'cards'
)
SELECT response_id, judged.collection, judged.item_key, CASE
    WHEN NOT fits THEN 'rejected'
    WHEN judged.item_key IS NULL THEN 'inserted'
    WHEN stored.item_key IS NOT NULL THEN 'stored'
    WHEN response_id > min(response_id) OVER (PARTITION BY judged.collection, judged.item_key, fits)
        THEN 'repeat'
    ELSE 'inserted'
END AS outcome
FROM judged LEFT JOIN stored USING (collection, item_key)
