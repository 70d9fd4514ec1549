SELECT l.visit_id,
       CASE WHEN l.lists = 0 THEN NULL WHEN l.tied = 1 THEN l.one ELSE l.uni END AS watch_ids,
       l.date, l.meta_subproc_code, l.meta_timestamp, s.first_loaded, s.versions
FROM (SELECT visit_id, count(*) AS tied, count(watch_ids) AS lists, any_value(watch_ids) AS one,
             list_sort(list_distinct(flatten(list(watch_ids)))) AS uni,
             max(date) AS date, max(meta_subproc_code) AS meta_subproc_code, max(meta_timestamp) AS meta_timestamp
      FROM {{latest_visit_rows}} r GROUP BY visit_id) l
JOIN (SELECT visit_id, count(*) AS versions, min(meta_timestamp) AS first_loaded FROM visits GROUP BY visit_id) s
  USING (visit_id)
