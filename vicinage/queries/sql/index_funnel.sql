WITH $source_rows,
judged AS (
    SELECT collection, CASE
        WHEN selected IS NOT TRUE THEN 'filtered'
        WHEN identity IS NULL THEN 'no_key'
        WHEN length(identity) > longest THEN 'too_long'
        WHEN is_stored THEN 'stored'
        WHEN row_number() OVER (PARTITION BY collection, identity, selected) = 1 THEN 'new'
        ELSE 'repeat'
    END AS outcome
    FROM source_rows LEFT JOIN indexed USING (collection, identity)
)
SELECT collection, outcome, count(*) AS row_count FROM judged GROUP BY ALL
