WITH loads AS (SELECT 'raw_hits' AS source, meta_timestamp::DATE AS day FROM raw_hits
               UNION ALL SELECT 'visits', meta_timestamp::DATE FROM visits
               UNION ALL SELECT 'shop_hits', meta_timestamp::DATE FROM shop_hits
               UNION ALL SELECT 'shop_visits', meta_timestamp::DATE FROM shop_visits
               UNION ALL SELECT 'change_groups', changed_at::DATE FROM change_groups
               UNION ALL SELECT 'taxpayers', loaded_at::DATE FROM taxpayers),
     spans AS (SELECT source, min(day) AS first_day, max(day) AS last_day FROM loads GROUP BY source),
     days AS (SELECT source, first_day, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM spans),
     n AS (SELECT d.source, d.first_day, d.day, count(l.day) AS rows
           FROM days d LEFT JOIN loads l ON l.source = d.source AND l.day = d.day GROUP BY ALL)
SELECT a.source, a.day, a.rows, CASE WHEN a.day >= a.first_day + 7 THEN sum(b.rows)::BIGINT END AS previous_rows,
       coalesce(a.day >= a.first_day + 7 AND 14 * a.rows < sum(b.rows), false) AS low
FROM n a LEFT JOIN n b ON b.source = a.source AND b.day < a.day AND b.day >= a.day - 7
GROUP BY a.source, a.first_day, a.day, a.rows
