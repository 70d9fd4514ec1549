WITH b AS (SELECT coalesce(min(meta_checkpoint) FILTER (WHERE meta_timestamp >= TIMESTAMP '2024-03-01 00:00:00'),
                           DATE '1970-01-01') AS bound FROM raw_hits)
SELECT b.bound, count(*) FILTER (WHERE r.meta_checkpoint >= b.bound) AS rows_to_read,
       count(*) FILTER (WHERE r.meta_timestamp >= TIMESTAMP '2024-03-01 00:00:00') AS changed_rows
FROM raw_hits r, b GROUP BY b.bound
