-- The latest version of each (watch_id, client_id): greatest load time, then payload text.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY watch_id, client_id
                               ORDER BY meta_timestamp DESC, data DESC) AS rn
  FROM {{decoded_hits_payload}} d) x
WHERE rn = 1
