WITH $refreshed
SELECT pageid, embedding FROM refreshed
UNION ALL
SELECT pageid, embedding FROM article_vectors ANTI JOIN refreshed USING (pageid)
WHERE pageid IN (SELECT id FROM articles)
