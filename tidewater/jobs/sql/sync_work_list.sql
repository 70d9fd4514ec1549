SELECT task_id, any_value(db) AS db, any_value(schema_name) AS schema_name, any_value(obj) AS obj,
       action, max(obj_kind) AS obj_kind, list_sort(list_distinct(list(target))) AS targets
FROM {{sync_plan}} p WHERE action IN ('CREATE', 'UPDATE', 'DROP') GROUP BY task_id, action
