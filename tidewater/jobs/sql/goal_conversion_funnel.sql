WITH m AS (SELECT * FROM {{mart_of_feeds}} f WHERE visit_id IS NOT NULL),
     pairs AS (SELECT DISTINCT e.feed, e.visit_id, e.counter_id, e.date_time
               FROM m e JOIN m p ON p.feed = e.feed AND p.visit_id = e.visit_id
                AND p.counter_id IS NOT DISTINCT FROM e.counter_id AND p.date_time <= e.date_time
               WHERE e.hit_type = 'event' AND p.hit_type = 'pageview'),
     goals AS (SELECT DISTINCT p.feed, p.visit_id, p.counter_id
               FROM pairs p JOIN m g ON p.feed = g.feed AND p.visit_id = g.visit_id
                AND p.counter_id IS NOT DISTINCT FROM g.counter_id AND g.date_time >= p.date_time
               WHERE g.hit_type = 'goal'),
     v AS (SELECT feed, visit_id, counter_id, min(date) AS date, bool_or(hit_type = 'pageview') AS seen
           FROM m GROUP BY ALL)
SELECT v.date, v.counter_id, count(*) AS visits, count(*) FILTER (WHERE seen) AS pageview_visits,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.feed = v.feed AND p.visit_id = v.visit_id
                                      AND p.counter_id IS NOT DISTINCT FROM v.counter_id)) AS event_visits,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM goals g WHERE g.feed = v.feed AND g.visit_id = v.visit_id
                                      AND g.counter_id IS NOT DISTINCT FROM v.counter_id)) AS goal_visits
FROM v GROUP BY v.date, v.counter_id
