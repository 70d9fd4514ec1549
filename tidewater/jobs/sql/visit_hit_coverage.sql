SELECT s.visit_id, d.date, coalesce(c.listed, 0) AS listed, coalesce(c.found, 0) AS found,
       coalesce(c.listed, 0) - coalesce(c.found, 0) AS missing, s.versions
FROM (SELECT visit_id, count(*) AS versions FROM visits GROUP BY visit_id) s
JOIN (SELECT visit_id, max(date) AS date FROM {{latest_visit_rows}} r GROUP BY visit_id) d USING (visit_id)
LEFT JOIN (SELECT l.visit_id, count(*) AS listed, count(w.watch_id) AS found
           FROM {{visit_hit_links}} l LEFT JOIN {{valid_watch_ids}} w ON l.watch_id = w.watch_id
           GROUP BY l.visit_id) c USING (visit_id)
