WITH $view_pairs,
$stored,
found AS (
    SELECT search_id, uuid,
           row_number() OVER (PARTITION BY search_id ORDER BY dst, uuid)::INT AS card_rank
    FROM pairs WHERE view = 'full' QUALIFY card_rank <= 5
), terms AS (
    SELECT search_id, card_rank, uuid, collection, item_key AS word,
           round(list_distance(full_embedding::DOUBLE[], vector), 6) AS dst
    FROM found JOIN card_vectors USING (uuid), usable WHERE collection IN ('words', 'definitions')
)
SELECT search_id, card_rank, uuid, collection, row_number() OVER (
           PARTITION BY search_id, card_rank, collection ORDER BY dst, word
       )::INT AS rank,
       word, dst
FROM terms QUALIFY rank <= 10
