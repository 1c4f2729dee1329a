WITH $text_searches,
$stored,
pairs AS (
    SELECT search_id, item_key, if(collection = 'cards', detail, item_key) AS item,
           round(list_distance(asked.vector, stored.vector), 6) AS dst
    FROM asked JOIN stored USING (collection)
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY dst, item_key)::INT AS rank,
       item, dst
FROM pairs QUALIFY rank <= 5
