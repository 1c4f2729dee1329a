WITH $refreshed
SELECT * FROM refreshed
