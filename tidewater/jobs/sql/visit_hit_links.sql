SELECT DISTINCT visit_id, watch_id, date, meta_subproc_code
FROM (SELECT visit_id, unnest(watch_ids) AS watch_id,
             max(date) OVER (PARTITION BY visit_id) AS date,
             max(meta_subproc_code) OVER (PARTITION BY visit_id) AS meta_subproc_code
      FROM {{latest_visit_rows}} r) x
WHERE watch_id IS NOT NULL
