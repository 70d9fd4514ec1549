SELECT item_id, change_id, field_name, old_side, new_side FROM (
  SELECT item_id, change_id, field_name,
         left(coalesce(old_value, old_description), 32) AS old_side,
         left(coalesce(new_value, new_description), 32) AS new_side
  FROM change_items
  WHERE field_type = 'custom'
    AND lower(rtrim(field_name)) IN (SELECT lower(rtrim(name)) FROM field_names WHERE field_id IN (9001, 9002))) i
WHERE old_side IS NULL OR new_side IS NULL OR old_side <> new_side
