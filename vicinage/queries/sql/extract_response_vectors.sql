WITH $answers
SELECT response_id, n_vectors, len(vector_1)::INT AS dims,
       CASE WHEN first_is_usable THEN vector_1 END AS embedding,
       CASE WHEN json_type(document, '/error') = 'VARCHAR' THEN document ->> '/error' END AS error
FROM answers
