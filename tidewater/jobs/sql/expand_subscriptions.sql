WITH t AS (SELECT * FROM subscriptions WHERE master = 'srv-m01' AND deleted = 0),
     lists AS (SELECT task_id, master, db, schema_name, obj, string_split(targets, '|') AS l
               FROM t WHERE target_type = 1 AND targets IS NOT NULL
               UNION ALL
               SELECT t.task_id, t.master, t.db, t.schema_name, t.obj, string_split(g.targets, '|')
               FROM t JOIN target_groups g ON t.targets = g.group_id AND g.deleted = 0
               WHERE t.target_type = 2)
SELECT DISTINCT task_id, db, schema_name, obj, target
FROM (SELECT *, unnest(l) AS target FROM lists) x WHERE target <> master
