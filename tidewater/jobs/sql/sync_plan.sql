WITH k AS (SELECT * FROM {{quarantine_rows}} q WHERE kept),
     c AS (SELECT * FROM {{catalog_entries}} x),
     j AS (SELECT k.task_id, k.db, k.schema_name, k.obj, k.target,
                  trim(m.obj_type) AS m_type, m.modify_date AS m_date, m.server IS NOT NULL AS on_m,
                  trim(r.obj_type) AS r_type, r.modify_date AS r_date, r.modify_date IS NOT NULL AS on_r
           FROM k
           LEFT JOIN c m ON m.server = 'srv-m01' AND m.db = k.db AND m.schema_name = k.schema_name AND m.obj = k.obj
           LEFT JOIN c r ON r.server = k.target AND r.db = k.db AND r.schema_name = k.schema_name AND r.obj = k.obj)
SELECT task_id, db, schema_name, obj, target,
       CASE WHEN on_m AND NOT on_r THEN 'CREATE'
            WHEN on_r AND NOT on_m THEN 'DROP'
            WHEN on_m AND on_r AND m_type <> r_type THEN 'ERROR'
            WHEN on_m AND on_r AND m_date > r_date THEN 'UPDATE' END AS action,
       coalesce(m_type, r_type) AS obj_type, obj_kind
FROM j LEFT JOIN {{object_kinds}} o ON code = coalesce(m_type, r_type)
