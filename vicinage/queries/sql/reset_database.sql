WITH $full_store
SELECT collection AS table_name, column_names, rows_before, 0::BIGINT AS rows_after FROM full_store
UNION ALL
SELECT 'searches', NULL, count(*), NULL FROM saved_searches
