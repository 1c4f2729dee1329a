WITH $source_rows,
$printings,
winners AS (
    SELECT * FROM printings ANTI JOIN card_vectors USING (name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY length(text) DESC, uuid, row_no) = 1
), judged AS (
    SELECT collection, position, if(collection = 'articles', 'pageid', 'word') || CASE
        WHEN identity IS NULL AND collection <> 'articles' THEN ': missing'
        WHEN length(identity) > longest THEN ': too_long'
    END AS reason
    FROM source_rows WHERE selected AND collection <> 'cards'
    UNION ALL
    SELECT 'cards', row_no, CASE
        WHEN uuid IS NULL THEN 'uuid: missing'
        WHEN NOT regexp_full_match(uuid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
            THEN 'uuid: malformed'
        WHEN length(name) > 800 THEN 'name: too_long'
        WHEN uuid IN (SELECT uuid FROM card_vectors) THEN 'uuid: stored'
        WHEN count(*) OVER (PARTITION BY uuid) > 1 THEN 'uuid: repeated'
    END
    FROM winners
)
SELECT * FROM judged WHERE reason IS NOT NULL
