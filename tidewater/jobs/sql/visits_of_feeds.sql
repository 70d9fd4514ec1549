-- Visits of both feeds whose latest row is of the main kind.
SELECT feed, visit_id, min(date) AS date
FROM (SELECT *, max(meta_timestamp) OVER (PARTITION BY feed, visit_id) AS latest
      FROM (SELECT 'main' AS feed, * FROM visits UNION ALL SELECT 'shop', * FROM shop_visits) a) b
WHERE meta_timestamp = latest AND meta_subproc_code = 'visits' GROUP BY ALL
