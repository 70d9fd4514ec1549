WITH m AS (SELECT *, row_number() OVER (PARTITION BY feed, visit_id ORDER BY date_time, watch_id, client_id) AS n
           FROM {{mart_of_feeds}} f WHERE visit_id IS NOT NULL),
     g AS (SELECT feed, visit_id, list_sort(list(DISTINCT goal)) AS goals
           FROM (SELECT feed, visit_id, unnest(goals_id) AS goal FROM m) x WHERE goal IS NOT NULL GROUP BY ALL)
SELECT v.feed, v.visit_id, v.date, arg_min(m.client_id, n) AS client_id, min(date_time) AS started_at, max(date_time) AS ended_at,
       count(n) AS hits, count(*) FILTER (WHERE hit_type = 'pageview') AS pageviews,
       count(*) FILTER (WHERE regexp_full_match(order_price, '[0-9]+(\.[0-9]{1,2})?')
                        AND try_cast(order_price AS DECIMAL(20,2)) IS NOT NULL) AS orders,
       arg_min(url, n) FILTER (WHERE hit_type = 'pageview' AND url IS NOT NULL) AS entry_url,
       arg_max(url, n) FILTER (WHERE hit_type = 'pageview' AND url IS NOT NULL) AS exit_url,
       coalesce(any_value(g.goals), []) AS goals, arg_min(gclid, n) FILTER (WHERE gclid IS NOT NULL) AS gclid
FROM {{visits_of_feeds}} v LEFT JOIN m USING (feed, visit_id) LEFT JOIN g USING (feed, visit_id)
GROUP BY v.feed, v.visit_id, v.date
