SELECT date_trunc('month', g.changed_at)::DATE AS month, lower(rtrim(i.field_name)) AS field,
       count(*) AS items, count(DISTINCT g.entity_id) AS entities,
       count(*) FILTER (WHERE i.field_type = 'system') AS system_items
FROM change_items i JOIN change_groups g USING (change_id) GROUP BY ALL
