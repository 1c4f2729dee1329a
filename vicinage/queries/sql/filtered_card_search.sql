WITH $view_pairs,
listings AS (SELECT * FROM cards QUALIFY row_no = min(row_no) OVER (PARTITION BY uuid))
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY dst, uuid)::INT AS rank,
       uuid, type, mana_value, dst
FROM pairs JOIN listings USING (uuid)
WHERE view = 'full'
  AND (card_type IS NULL OR starts_with(type, card_type))
  AND (max_mana IS NULL OR mana_value <= max_mana)
QUALIFY rank <= max_hits
