-- accepted: the printing that indexing adds for each new card name.
winners AS (
    SELECT * FROM printings ANTI JOIN card_vectors USING (name)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY length(text) DESC, uuid, row_no) = 1
), accepted AS (
    SELECT * FROM winners ANTI JOIN card_vectors USING (uuid)
    QUALIFY count(*) OVER (PARTITION BY uuid) = 1
        AND coalesce(length(name), 0) <= 800
        AND regexp_full_match(uuid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
)
