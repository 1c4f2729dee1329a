WITH $printings
SELECT row_no, name, uuid, count(*) OVER (PARTITION BY name) AS printings,
       (name IN (SELECT name FROM card_vectors)) IS NOT TRUE AS is_new, base_prompt, full_prompt
FROM printings
QUALIFY row_number() OVER (PARTITION BY name ORDER BY length(text) DESC, uuid, row_no) = 1
