SELECT visit_id, watch_id, date FROM {{visit_hit_links}} l
WHERE watch_id NOT IN (SELECT watch_id FROM {{valid_watch_ids}} w)
