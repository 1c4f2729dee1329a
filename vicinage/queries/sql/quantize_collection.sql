WITH $stored,
peaks AS (
    SELECT item_key AS word, vector, list_max(list_transform(vector, lambda x: abs(x))) AS peak
    FROM usable WHERE collection = 'definitions'
), coded AS (
    SELECT *, list_transform(vector, lambda x: if(peak = 0, 0, round(127 * x / peak))) AS steps
    FROM peaks
)
SELECT word, peak, steps::TINYINT[] AS codes,
       round(list_distance(vector, list_transform(steps, lambda x: x * peak / 127)), 6) AS error
FROM coded
