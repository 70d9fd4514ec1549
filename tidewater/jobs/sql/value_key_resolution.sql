WITH used AS (SELECT raw_key, count(*) AS uses FROM (
                SELECT current_raw_key AS raw_key FROM entities
                UNION ALL SELECT old_value FROM change_items
                UNION ALL SELECT new_value FROM change_items) u
              WHERE raw_key IS NOT NULL GROUP BY raw_key)
SELECT u.raw_key,
       CASE WHEN trim(replace(u.raw_key, '0', '')) = '' THEN 0 ELSE k.value_id END AS value_id,
       CASE WHEN trim(replace(u.raw_key, '0', '')) = '' THEN 'ZERO' ELSE k.value_key END AS value_key,
       CASE WHEN trim(replace(u.raw_key, '0', '')) = '' THEN 'zero'
            WHEN k.value_id IS NOT NULL THEN 'resolved' ELSE 'unresolved' END AS status,
       u.uses
FROM used u LEFT JOIN value_keys k ON u.raw_key = k.raw_key
