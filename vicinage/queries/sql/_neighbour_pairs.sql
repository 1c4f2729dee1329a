-- From usable: neighbours, each row with every other of its collection, placed by distance.
neighbours AS NOT MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY collection, item_key ORDER BY dst, other_key
    )::INT AS place
    FROM (
        SELECT collection, own.item_key, own.detail, other.item_key AS other_key,
               other.detail AS other_detail,
               round(list_distance(own.vector, other.vector), 6) AS dst
        FROM usable AS own JOIN usable AS other USING (collection)
        WHERE own.item_key <> other.item_key
    )
)
