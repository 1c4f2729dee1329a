WITH listings AS (
    SELECT uuid, coalesce(name, 'None') AS name, coalesce(type, 'None') AS kind, mana_cost,
           coalesce(text, 'None') AS rules, replace(rules, chr(10), ' ') AS line,
           format(
               ', cost {} (total {})',
               coalesce(mana_cost, 'None'), coalesce(printf('%.1f', mana_value), 'None')
           ) AS cost
    FROM cards SEMI JOIN card_vectors USING (uuid)
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY row_no) = 1
), prompts AS (
    SELECT uuid, 'base' AS view, format('[{}] {}', name, line) AS prompt
    FROM listings WHERE line <> rules
    UNION ALL
    SELECT uuid, 'full', format(
        'Game card "{}". Type "{}"{}. Description: {}',
        name, kind, if(mana_cost IS NULL, '', cost), line
    ) FROM listings WHERE line <> rules OR mana_cost IS NULL
),
$embedded
SELECT uuid, view, prompt, vector AS embedding FROM prompts JOIN embedded USING (prompt)
