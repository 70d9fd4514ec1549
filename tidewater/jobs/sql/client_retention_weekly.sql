WITH h AS (SELECT 'main' AS feed, client_id, date FROM {{latest_hits}} a
           UNION ALL SELECT 'shop', client_id, date FROM {{shop:latest_hits}} b),
     w AS (SELECT DISTINCT feed, client_id, date_trunc('week', date)::DATE AS week FROM h),
     c AS (SELECT feed, client_id, min(week) AS cohort_week FROM w GROUP BY ALL),
     sizes AS (SELECT feed, cohort_week, count(*) AS cohort_clients FROM c GROUP BY ALL)
SELECT c.feed, c.cohort_week, ((w.week - c.cohort_week) // 7)::INT AS week_no, count(*) AS clients, any_value(cohort_clients) AS cohort_clients
FROM c JOIN w USING (feed, client_id) JOIN sizes USING (feed, cohort_week) GROUP BY ALL
