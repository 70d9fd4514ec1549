SELECT s_watch::DECIMAL(19,0) AS watch_id, s_client AS client_id,
       max(meta_timestamp) AS meta_timestamp,
       arg_max(meta_checkpoint, (meta_timestamp, data)) AS meta_checkpoint,
       count(*) AS versions, count(DISTINCT data) AS distinct_payloads
FROM {{checked_hits}} c WHERE reason IS NULL
GROUP BY 1, 2
