WITH m AS (SELECT * FROM {{hits_mart_full_load}} x WHERE visit_id IS NOT NULL),
     pv AS (SELECT visit_id, bool_or(hit_type = 'goal') AS reached, count(ab_variant) AS nv FROM m GROUP BY visit_id),
     tags AS (SELECT DISTINCT visit_id, ab_variant FROM m WHERE ab_variant IS NOT NULL
              UNION ALL SELECT visit_id, 'none' FROM pv WHERE nv = 0)
SELECT ab_variant, count(*) AS visits, count(*) FILTER (WHERE reached) AS goal_visits,
       (count(*) FILTER (WHERE reached))::DOUBLE / count(*) AS rate
FROM tags JOIN pv USING (visit_id) GROUP BY ab_variant
