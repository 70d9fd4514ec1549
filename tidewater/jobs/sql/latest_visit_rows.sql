-- Rows of each visit tied for its greatest load time.
SELECT * EXCLUDE (mx) FROM (
  SELECT *, max(meta_timestamp) OVER (PARTITION BY visit_id) AS mx FROM visits) v
WHERE meta_timestamp = mx
