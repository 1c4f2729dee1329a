WITH $answers
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       if(known, collection, 'other') AS collection, count(*) AS responses,
       count(*) FILTER (coalesce(n_vectors, 0) = 0) AS failed,
       coalesce(
           sum(try_cast(document ->> '/total_duration' AS BIGINT)) FILTER (n_vectors > 0), 0
       )::BIGINT AS model_nanos
FROM answers WHERE received_at IS NOT NULL GROUP BY 1, 2
