WITH goals(goal, pattern) AS (VALUES ('cart', '%/cart%'), ('cart', '%/корзина%'), ('sale', '%/sale%'),
       ('sale', '%/скидки%'), ('delivery', '%/доставка%'), ('payment', 'https://pay.%')),
     views AS (SELECT *, split_part(split_part(url, '?', 1), '#', 1) AS page FROM {{hits_mart_full_load}} m
               WHERE hit_type = 'pageview' AND url IS NOT NULL),
     reached AS (SELECT DISTINCT v.hit_id, v.date, v.client_id, v.visit_id, g.goal
                 FROM views v JOIN goals g ON v.page LIKE g.pattern)
SELECT date, goal, count(*) AS pageviews, count(DISTINCT client_id) AS clients, count(DISTINCT visit_id) AS visits
FROM reached GROUP BY date, goal
