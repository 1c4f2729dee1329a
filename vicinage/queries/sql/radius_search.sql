WITH $search_pairs
SELECT search_id, item_key AS pageid,
       row_number() OVER (PARTITION BY search_id ORDER BY dst, item_key)::INT AS rank, dst
FROM pairs WHERE collection = 'articles' AND dst <= 1
