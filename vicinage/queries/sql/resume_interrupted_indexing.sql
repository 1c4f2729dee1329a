WITH $source_rows,
prompts AS (
    SELECT * FROM source_rows ANTI JOIN indexed USING (collection, identity)
    WHERE collection <> 'cards' AND selected AND length(identity) <= longest
    QUALIFY position = min(position) OVER (PARTITION BY collection, identity)
),
$embedded
SELECT collection, identity AS item_key, vector AS embedding
FROM prompts LEFT JOIN embedded USING (prompt)
