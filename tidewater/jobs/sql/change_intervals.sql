SELECT entity_id, change_id, new_side AS raw_key, day AS date_from,
       coalesce(lead(day) OVER (PARTITION BY entity_id ORDER BY change_id), DATE '2024-12-31') AS date_to
FROM {{value_transitions}} t
