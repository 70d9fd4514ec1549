SELECT meta_checkpoint, (meta_timestamp::DATE - date)::INTEGER AS days_late, count(*) AS rows,
       count(DISTINCT (watch_id, client_id)) AS hits
FROM {{decoded_hits_payload}} d GROUP BY ALL
