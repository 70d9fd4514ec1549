SELECT t.task_id, c.obj_type IS NOT NULL AS present, c.obj_type, c.modify_date
FROM subscriptions t
LEFT JOIN {{catalog_entries}} c ON c.server = t.master AND c.db = t.db AND c.schema_name = t.schema_name AND c.obj = t.obj
WHERE t.master = 'srv-m01' AND t.deleted = 0
