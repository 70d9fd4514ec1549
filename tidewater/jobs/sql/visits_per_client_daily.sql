SELECT client_id, date, count(*) AS hits, count(DISTINCT visit_id) AS visits,
       count(*) FILTER (WHERE visit_id IS NULL) AS orphan_hits
FROM {{hits_mart_full_load}} m GROUP BY ALL
