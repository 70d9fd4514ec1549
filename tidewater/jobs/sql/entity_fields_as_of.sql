WITH i AS (SELECT g.entity_id, i.field_type, lower(rtrim(i.field_name, ' ')) AS field, g.changed_at, i.item_id,
                  coalesce(old_value, old_description) AS o, coalesce(new_value, new_description) AS n,
                  g.changed_at < TIMESTAMP '2024-02-01 00:00:00' AS past
           FROM change_items i JOIN change_groups g USING (change_id))
SELECT entity_id, field_type, field, CASE WHEN past THEN n ELSE o END AS value, changed_at, past AS changed_before
FROM i
QUALIFY row_number() OVER (PARTITION BY entity_id, field_type, field ORDER BY past DESC,
  CASE WHEN past THEN -epoch_us(changed_at) ELSE epoch_us(changed_at) END,
  CASE WHEN past THEN -item_id ELSE item_id END) = 1
