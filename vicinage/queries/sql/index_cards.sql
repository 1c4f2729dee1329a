WITH $printings,
$new_cards,
prompts AS (SELECT unnest([base_prompt, full_prompt]) AS prompt FROM accepted),
$embedded
SELECT uuid, name, short.vector AS base_embedding, long.vector AS full_embedding
FROM accepted
JOIN embedded AS short ON short.prompt = base_prompt
JOIN embedded AS long ON long.prompt = full_prompt
