WITH v AS (SELECT feed, visit_id, split_part(split_part(url, '?', 1), '#', 1) AS page,
                  row_number() OVER (PARTITION BY feed, visit_id ORDER BY date_time, watch_id, client_id) AS n
           FROM {{mart_of_feeds}} f WHERE hit_type = 'pageview' AND visit_id IS NOT NULL AND url IS NOT NULL),
     steps AS (SELECT coalesce(a.feed, b.feed) AS feed, coalesce(a.visit_id, b.visit_id) AS visit_id, a.page AS from_page, b.page AS to_page
               FROM v a FULL JOIN v b ON a.feed = b.feed AND a.visit_id = b.visit_id AND b.n = a.n + 1)
SELECT feed, from_page, to_page, count(*) AS steps, count(DISTINCT visit_id) AS visits FROM steps GROUP BY ALL
