SELECT date, counter_id, hit_type, count(*) AS hits, count(DISTINCT client_id) AS clients
FROM {{latest_hits}} l GROUP BY ALL
