WITH k AS (SELECT DISTINCT target, db, schema_name, obj FROM {{quarantine_rows}} q WHERE kept),
     c AS (SELECT * FROM {{catalog_entries}} x),
     p AS (SELECT k.target, m.modify_date AS m_date, r.modify_date AS r_date
           FROM k
           JOIN c m ON m.server = 'srv-m01' AND m.db = k.db AND m.schema_name = k.schema_name AND m.obj = k.obj
           JOIN c r ON r.server = k.target AND r.db = k.db AND r.schema_name = k.schema_name AND r.obj = k.obj
           WHERE trim(m.obj_type) = trim(r.obj_type) AND r.modify_date IS NOT NULL)
SELECT target, count(*) AS objects, count(*) FILTER (WHERE m_date > r_date) AS stale,
       max(CASE WHEN m_date > r_date
                THEN date_diff('second', date_trunc('second', r_date), date_trunc('second', m_date)) END)
         AS max_lag_seconds
FROM p GROUP BY target
