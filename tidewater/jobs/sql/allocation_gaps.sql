WITH iv AS (SELECT entity_id, date_from, date_to FROM {{history_intervals}} h WHERE date_from < date_to),
     s AS (SELECT entity_id, date_from,
                  max(date_to) OVER (PARTITION BY entity_id ORDER BY date_from, date_to
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
           FROM iv)
SELECT entity_id, covered AS gap_from, date_from AS gap_to, (date_from - covered)::INTEGER AS days
FROM s WHERE covered < date_from
UNION ALL
SELECT entity_id, max(date_to) AS gap_from, DATE '2024-12-31' AS gap_to,
       (DATE '2024-12-31' - max(date_to))::INTEGER AS days
FROM iv GROUP BY entity_id HAVING max(date_to) < DATE '2024-12-31'
