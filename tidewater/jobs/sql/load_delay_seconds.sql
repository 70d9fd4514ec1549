SELECT watch_id, client_id, date_time, meta_timestamp,
       date_diff('second', date_trunc('second', date_time), date_trunc('second', meta_timestamp)) AS delay_seconds
FROM {{latest_hits}} l
