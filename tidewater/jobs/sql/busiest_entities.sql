WITH e AS (SELECT entity_id, count(*) AS edits FROM change_groups GROUP BY entity_id),
     r AS (SELECT *, rank() OVER (ORDER BY edits DESC) AS rnk FROM e)
SELECT r.entity_id, n.project_id, r.edits, r.rnk::INTEGER AS rank
FROM r LEFT JOIN entities n USING (entity_id) WHERE rnk <= 20
