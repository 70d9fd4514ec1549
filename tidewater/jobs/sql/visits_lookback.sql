WITH b AS (SELECT coalesce(min(meta_checkpoint) FILTER (WHERE meta_timestamp >= TIMESTAMP '2024-03-01 00:00:00'),
                           DATE '1970-01-01') AS bound FROM raw_hits),
     f AS (SELECT min(date) AS first_date FROM {{decoded_hits_payload}} d
           WHERE meta_checkpoint >= (SELECT bound FROM b))
SELECT visit_id, watch_ids, date, meta_subproc_code, meta_timestamp FROM visits
WHERE meta_subproc_code = 'visits'
  AND (date >= (SELECT first_date FROM f) - INTERVAL 1 DAY OR meta_timestamp >= TIMESTAMP '2024-03-01 00:00:00')
