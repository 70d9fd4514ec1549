WITH m AS (SELECT * FROM {{hits_mart_full_load}} f WHERE visit_id IS NOT NULL),
     landing AS (SELECT visit_id, url FROM m WHERE hit_type = 'pageview' AND url IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY date_time, watch_id, client_id) = 1),
     v AS (SELECT visit_id, count(*) FILTER (WHERE hit_type = 'pageview') AS views,
                  count(*) FILTER (WHERE not_bounce = 1) AS stayed, count(*) FILTER (WHERE hit_type = 'goal') AS goals
           FROM m GROUP BY visit_id)
SELECT split_part(split_part(url, '?', 1), '#', 1) AS page, count(*) AS visits,
       count(*) FILTER (WHERE views = 1 AND stayed = 0) AS bounces, count(*) FILTER (WHERE goals > 0) AS goal_visits
FROM landing JOIN v USING (visit_id) GROUP BY page
