-- card_views: one row per stored card and view.
card_views AS (
    SELECT uuid, name, base_embedding IS NOT NULL AND full_embedding IS NOT NULL AS has_both,
           unnest(['base', 'full']) AS view,
           unnest([base_embedding, full_embedding])::DOUBLE[] AS vector
    FROM card_vectors
)
