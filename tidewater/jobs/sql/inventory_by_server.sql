SELECT server, db, obj_kind, count(DISTINCT (schema_name, obj)) AS objects, max(modify_date) AS latest
FROM object_inventory LEFT JOIN {{object_kinds}} k ON code = trim(obj_type)
GROUP BY ALL
