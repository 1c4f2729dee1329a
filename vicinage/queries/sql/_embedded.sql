-- From prompts(prompt): embedded(prompt, vector), the hashing embedding of each non-null prompt.
distinct_prompts AS MATERIALIZED (
    SELECT row_number() OVER () AS prompt_no, prompt
    FROM (SELECT DISTINCT prompt FROM prompts WHERE prompt IS NOT NULL)
), token_hashes AS (
    SELECT prompt_no, ('0x' || md5(token)[:8])::BIGINT AS hash
    FROM (
        SELECT prompt_no, unnest(regexp_extract_all(lower(prompt), '[\p{L}\p{N}]+')) AS token
        FROM distinct_prompts
    )
), slot_sums AS (
    SELECT prompt_no, hash % 1024 AS slot, sum(1 - 2 * (hash // 1024 % 2))::DOUBLE AS total
    FROM token_hashes GROUP BY ALL HAVING total <> 0
), slot_values AS (
    SELECT prompt_no, slot, total / sqrt(sum(total * total) OVER (PARTITION BY prompt_no)) AS share
    FROM slot_sums
), embedded AS (
    SELECT prompt, vector
    FROM distinct_prompts JOIN (
        SELECT prompt_no, list(coalesce(share, 0)::FLOAT ORDER BY slot) AS vector
        FROM (SELECT prompt_no, unnest(range(1024)) AS slot FROM distinct_prompts)
        LEFT JOIN slot_values USING (prompt_no, slot)
        GROUP BY prompt_no
    ) USING (prompt_no)
)
