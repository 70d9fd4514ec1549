SELECT entity_id, day, change_id, new_side, prev_side FROM (
  SELECT *, lag(new_side) OVER (PARTITION BY entity_id ORDER BY day) AS prev_side
  FROM {{last_change_per_day}} d) x
WHERE coalesce(new_side, '') <> coalesce(prev_side, '')
