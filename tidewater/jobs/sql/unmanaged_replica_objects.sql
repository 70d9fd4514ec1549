WITH lists AS (SELECT master, db, schema_name, obj, string_split(targets, '|') AS l FROM subscriptions
               WHERE target_type = 1 AND deleted = 0
               UNION ALL
               SELECT s.master, s.db, s.schema_name, s.obj, string_split(g.targets, '|')
               FROM subscriptions s JOIN target_groups g ON s.targets = g.group_id AND g.deleted = 0
               WHERE s.target_type = 2 AND s.deleted = 0),
     tasks AS (SELECT * FROM (SELECT *, unnest(l) AS target FROM lists) x WHERE target <> master),
     objects AS (SELECT * FROM object_inventory
                 WHERE trim(obj_type) IN ('P', 'PC', 'RF', 'V', 'TF', 'FT', 'FN', 'FS', 'AF'))
SELECT o.server, o.db, o.schema_name, o.obj, max(o.modify_date) AS modify_date,
       (o.db, o.schema_name, o.obj) IN (SELECT (db, schema_name, obj) FROM objects
                                        WHERE server IN (SELECT master FROM subscriptions)) AS on_master
FROM objects o
WHERE o.server IN (SELECT target FROM tasks) AND o.server NOT IN (SELECT master FROM subscriptions)
  AND NOT EXISTS (SELECT 1 FROM tasks t WHERE t.target = o.server AND t.db = o.db
                  AND t.schema_name = o.schema_name AND t.obj = o.obj)
GROUP BY o.server, o.db, o.schema_name, o.obj
