SELECT db, schema_name, obj, list_sort(list_distinct(list(server))) AS servers,
       list_sort(list_distinct(list(trim(obj_type)))) AS codes
FROM object_inventory GROUP BY ALL
