WITH $search_pairs,
by_vector AS (
    SELECT search_id, item_key AS pageid,
           row_number() OVER (PARTITION BY search_id ORDER BY dst, item_key)::INT AS vector_rank
    FROM pairs WHERE collection = 'articles' QUALIFY vector_rank <= 50
), first_texts AS MATERIALIZED (
    SELECT id AS pageid, regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}]+') AS terms
    FROM articles WHERE id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
), corpus AS (
    SELECT count(*) AS page_count, avg(len(terms)) AS mean_size FROM first_texts
), postings AS (
    SELECT pageid, size, term, count(*) AS uses, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT pageid, len(terms) AS size, unnest(terms) AS term FROM first_texts)
    GROUP BY pageid, size, term
), search_terms AS (
    SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term
    FROM saved_searches
), relevant AS (
    SELECT search_id, pageid, round(sum(
        ln(1 + (page_count - holders + 0.5) / (holders + 0.5))
        * uses * 2.2 / (uses + 1.2 * (0.25 + 0.75 * size / mean_size))
    ), 6) AS relevance
    FROM search_terms JOIN postings USING (term), corpus GROUP BY search_id, pageid
), by_keyword AS (
    SELECT search_id, pageid, row_number() OVER (
        PARTITION BY search_id ORDER BY relevance DESC, pageid
    )::INT AS keyword_rank
    FROM relevant QUALIFY keyword_rank <= 50
), fused AS (
    SELECT *, round(
        coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0), 8
    ) AS score
    FROM by_vector FULL JOIN by_keyword USING (search_id, pageid)
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY score DESC, pageid)::INT AS rank,
       pageid, vector_rank, keyword_rank, score
FROM fused QUALIFY rank <= 10
