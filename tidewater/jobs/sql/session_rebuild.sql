WITH m AS (SELECT *, lag(date_time) OVER (PARTITION BY feed, client_id ORDER BY date_time) AS before
           FROM {{mart_of_feeds}} f),
     s AS (SELECT *, sum((before IS NULL OR date_time > before + INTERVAL 30 MINUTE)::INT)
                     OVER (PARTITION BY feed, client_id ORDER BY date_time RANGE UNBOUNDED PRECEDING) AS session FROM m)
SELECT feed, client_id, min(date_time) AS started_at, max(date_time) AS ended_at, count(*) AS hits,
       count(*) FILTER (WHERE hit_type = 'pageview') AS pageviews, count(DISTINCT visit_id) AS feed_visits,
       count(*) FILTER (WHERE visit_id IS NULL) AS unlisted_hits
FROM s GROUP BY feed, client_id, session
