WITH $printings,
best AS (
    SELECT name, count(*) AS copies, first(uuid ORDER BY length(text) DESC, uuid) AS best_uuid
    FROM printings GROUP BY name
)
SELECT uuid, name, coalesce(copies, 0) AS printings, best_uuid, CASE
    WHEN copies IS NULL THEN 'no_source' WHEN best_uuid = uuid THEN 'current' ELSE 'superseded'
END AS status
FROM card_vectors LEFT JOIN best USING (name)
