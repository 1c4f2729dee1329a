WITH prompts AS (SELECT text AS prompt FROM documents UNION ALL SELECT text FROM benchmark),
$embedded,
nonzero AS MATERIALIZED (
    SELECT prompt AS text, vector::DOUBLE[] AS vector
    FROM embedded WHERE list_min(vector) <> 0 OR list_max(vector) <> 0
), pairs AS (
    SELECT item_id, doc_id, lang, round(list_distance(item.vector, document.vector), 6) AS dst
    FROM (SELECT item_id, vector FROM benchmark JOIN nonzero USING (text)) AS item,
         (SELECT doc_id, lang, vector FROM documents JOIN nonzero USING (text)) AS document
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY dst, doc_id)::INT AS rank,
       doc_id, lang, dst
FROM pairs QUALIFY rank <= 5
