WITH $stored
SELECT collection, item_key, min(item_key) OVER copies AS first_key,
       count(*) OVER copies AS group_size
FROM usable
WINDOW copies AS (PARTITION BY collection, list_transform(vector, lambda x: if(x = 0, 0, x)))
QUALIFY group_size > 1
