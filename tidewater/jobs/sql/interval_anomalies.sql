WITH h AS (SELECT entity_id, value_id, date_from, date_to FROM {{history_intervals}} x)
SELECT entity_id, value_id, date_from, date_to, 'inverted' AS anomaly FROM h WHERE date_to < date_from
UNION ALL
SELECT a.entity_id, a.value_id, a.date_from, a.date_to, 'overlap' FROM h a
WHERE a.date_from < a.date_to AND EXISTS (
  SELECT 1 FROM h b WHERE b.entity_id = a.entity_id AND b.date_from < b.date_to
    AND NOT (b.value_id = a.value_id AND b.date_from = a.date_from)
    AND greatest(a.date_from, b.date_from) < least(a.date_to, b.date_to))
