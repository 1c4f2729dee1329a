SELECT uuid, name, base_embedding, full_embedding FROM card_vectors
