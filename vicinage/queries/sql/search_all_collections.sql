WITH $search_pairs
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY dst, collection, item_key)::INT AS rank,
       collection, item_key, dst
FROM pairs QUALIFY rank <= 10
