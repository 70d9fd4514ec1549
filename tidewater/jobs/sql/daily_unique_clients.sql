SELECT date, counter_id, count(DISTINCT client_id) AS clients,
       count(DISTINCT (watch_id, client_id)) AS hits
FROM {{decoded_hits_payload}} d GROUP BY ALL
