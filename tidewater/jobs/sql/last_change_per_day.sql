SELECT entity_id, day, item_id, change_id, changed_at, new_side FROM (
  SELECT g.entity_id, g.changed_at::DATE AS day, t.item_id, t.change_id, g.changed_at, t.new_side,
         row_number() OVER (PARTITION BY g.entity_id, g.changed_at::DATE
                            ORDER BY g.changed_at DESC, t.item_id DESC) AS rn
  FROM {{tracked_field_items}} t JOIN change_groups g USING (change_id)) x
WHERE rn = 1
