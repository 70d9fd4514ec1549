WITH v AS (SELECT date, meta_subproc_code, coalesce(len(list_distinct(watch_ids)), 0) AS n
           FROM {{visit_latest_version}} x)
SELECT date, meta_subproc_code, count(*) AS visits, count(*) FILTER (WHERE n = 0) AS empty_visits,
       sum(n)::BIGINT AS hits, max(n) AS max_hits,
       count(*) FILTER (WHERE n = 1) AS visits_1,
       count(*) FILTER (WHERE n BETWEEN 2 AND 5) AS visits_2_5,
       count(*) FILTER (WHERE n BETWEEN 6 AND 20) AS visits_6_20,
       count(*) FILTER (WHERE n BETWEEN 21 AND 100) AS visits_21_100,
       count(*) FILTER (WHERE n > 100) AS visits_over_100
FROM v GROUP BY date, meta_subproc_code
