WITH $search_pairs
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY dst, item_key)::INT AS rank,
       item_key AS pageid, dst
FROM pairs WHERE collection = 'articles' QUALIFY rank <= 5
