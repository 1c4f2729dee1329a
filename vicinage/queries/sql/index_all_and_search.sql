WITH $source_rows,
$printings,
winners AS (
    SELECT * FROM printings
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY length(text) DESC, uuid, row_no) = 1
), entries AS MATERIALIZED (
    SELECT collection, identity AS item_key, identity AS item, prompt
    FROM source_rows
    WHERE selected AND collection <> 'cards'
      AND (length(identity) <= longest OR (identity IS NULL AND collection = 'articles'))
    QUALIFY identity IS NULL OR position = min(position) OVER (PARTITION BY collection, identity)
    UNION ALL
    SELECT 'cards', uuid, name, base_prompt FROM winners
    QUALIFY count(*) OVER (PARTITION BY uuid) = 1
        AND coalesce(length(name), 0) <= 800
        AND regexp_full_match(uuid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
), prompts AS (SELECT prompt FROM entries UNION ALL SELECT text FROM saved_searches),
$embedded,
vectors AS MATERIALIZED (SELECT prompt, vector::DOUBLE[] AS vector FROM embedded),
asked AS MATERIALIZED (
    SELECT search_id, collection, vector FROM saved_searches JOIN vectors ON prompt = text
), filled AS MATERIALIZED (
    SELECT * FROM entries LEFT JOIN vectors USING (prompt)
), pairs AS MATERIALIZED (
    SELECT search_id, item_key, item, round(list_distance(asked.vector, filled.vector), 6) AS dst
    FROM asked JOIN filled USING (collection)
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY dst, item_key)::INT AS rank,
       item, dst
FROM pairs QUALIFY rank <= 5
