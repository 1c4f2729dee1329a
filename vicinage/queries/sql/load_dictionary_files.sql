WITH $dictionary_records
SELECT * FROM dictionary_records
