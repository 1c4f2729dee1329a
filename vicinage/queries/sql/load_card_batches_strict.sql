WITH $answers,
judged AS (
    SELECT batch_id, item_key, response_id NOT IN (SELECT response_id FROM faults) AS fits
    FROM answers WHERE collection = 'cards'
), compared AS (
    SELECT *, fits AND (
        item_key IN (SELECT uuid FROM card_vectors)
        OR count(*) OVER (PARTITION BY item_key, fits) > 1
    ) AS clashes
    FROM judged
)
SELECT batch_id, count(*) AS responses, count(*) FILTER (NOT fits) AS invalid,
       count(*) FILTER (clashes) AS conflicts, invalid + conflicts = 0 AS accepted,
       if(accepted, responses, 0) AS rows_added
FROM compared GROUP BY batch_id
