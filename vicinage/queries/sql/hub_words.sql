WITH $stored,
$article_tags
SELECT item_key AS word, count(rank) AS times_listed, count(*) FILTER (rank = 1) AS times_first,
       avg(dst) AS mean_dst
FROM usable LEFT JOIN tags ON tags.word = item_key AND tags.collection = 'words'
WHERE usable.collection = 'words' GROUP BY item_key
