WITH b AS (SELECT coalesce(min(meta_checkpoint) FILTER (WHERE meta_timestamp >= TIMESTAMP '2024-03-01 00:00:00'),
                           DATE '1970-01-01') AS bound FROM raw_hits)
SELECT batch_min, source_min, batch_min > source_min AS gate_open
FROM (SELECT min(meta_timestamp) FILTER (WHERE meta_checkpoint >= (SELECT bound FROM b)) AS batch_min,
             min(meta_timestamp) AS source_min FROM raw_hits) x
