WITH $source_rows,
$answers,
$printings,
$new_cards,
entries AS (
    SELECT DISTINCT collection, identity FROM source_rows
    ANTI JOIN indexed USING (collection, identity)
    WHERE selected AND length(identity) <= longest AND collection <> 'cards'
    UNION ALL SELECT 'articles', 'no id' FROM articles WHERE id IS NULL
    UNION ALL SELECT 'cards', uuid FROM accepted
), pace AS (
    SELECT collection, avg(try_cast(document ->> '/total_duration' AS BIGINT) / 1e9) AS seconds_each
    FROM answers WHERE n_vectors > 0 GROUP BY collection
)
SELECT collection, count(identity) AS pending, seconds_each, pending * seconds_each AS seconds_left
FROM (SELECT unnest(['words', 'definitions', 'articles', 'cards']) AS collection)
LEFT JOIN entries USING (collection)
LEFT JOIN pace USING (collection)
GROUP BY collection, seconds_each
