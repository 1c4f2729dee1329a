WITH $source_rows,
identities AS (SELECT DISTINCT collection, identity FROM source_rows WHERE selected)
SELECT collection, count(identity) AS total, count(is_stored) AS done, total - done AS pending,
       100 * done / nullif(total, 0) AS pct
FROM (SELECT unnest(['words', 'definitions', 'articles', 'cards']) AS collection)
LEFT JOIN identities USING (collection)
LEFT JOIN indexed USING (collection, identity)
GROUP BY collection
