-- printings: the English cards that have a text, with both prompts.
printings AS (
    SELECT *,
           format('[{}] {}', coalesce(name, 'None'), text) AS base_prompt,
           format(
               'Game card "{}". Type "{}", cost {} (total {}). Description: {}',
               coalesce(name, 'None'), coalesce(type, 'None'), coalesce(mana_cost, 'None'),
               coalesce(printf('%.1f', mana_value), 'None'), text
           ) AS full_prompt
    FROM cards WHERE language = 'English' AND text <> ''
)
