-- One entry per server and object among replicable types; the newest row wins.
SELECT server, db, schema_name, obj, obj_type, modify_date FROM (
  SELECT *, row_number() OVER (PARTITION BY server, db, schema_name, obj
                               ORDER BY modify_date DESC NULLS LAST, obj_type DESC) AS rn
  FROM object_inventory WHERE trim(obj_type) IN ('P', 'PC', 'RF', 'V', 'TF', 'FT', 'FN', 'FS', 'AF')) x
WHERE rn = 1
