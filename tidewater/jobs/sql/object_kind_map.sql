SELECT server, db, schema_name, obj, trim(obj_type) AS obj_code, obj_kind
FROM object_inventory LEFT JOIN {{object_kinds}} k ON code = trim(obj_type)
