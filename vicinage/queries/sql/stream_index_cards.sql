WITH $printings,
winners AS (
    SELECT * FROM printings
    WHERE length(name) <= 800
      AND regexp_full_match(uuid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY length(text) DESC, uuid, row_no) = 1
), prompts AS (SELECT unnest([base_prompt, full_prompt]) AS prompt FROM winners),
$embedded
SELECT name, uuid, row_no, short.vector AS base_embedding, long.vector AS full_embedding
FROM winners
JOIN embedded AS short ON short.prompt = base_prompt
JOIN embedded AS long ON long.prompt = full_prompt
