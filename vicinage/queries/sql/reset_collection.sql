WITH $full_store
SELECT *, if(collection = 'articles', 0, rows_before) AS rows_after FROM full_store
