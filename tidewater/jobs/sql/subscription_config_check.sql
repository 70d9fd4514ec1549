WITH t AS (SELECT s.*, g.group_id, g.targets AS g_targets, g.deleted AS g_deleted,
                  CASE WHEN s.target_type = 1 THEN string_split(s.targets, '|')
                       WHEN s.target_type = 2 THEN string_split(g.targets, '|') END AS toks
           FROM subscriptions s LEFT JOIN target_groups g ON s.target_type = 2 AND s.targets = g.group_id
           WHERE s.deleted IS DISTINCT FROM 1)
SELECT task_id, master, reason FROM (
  SELECT task_id, master,
         CASE WHEN deleted IS NULL THEN 'null_deleted'
              WHEN target_type IS NULL OR target_type NOT IN (1, 2) THEN 'bad_type'
              WHEN targets IS NULL THEN 'no_targets'
              WHEN target_type = 2 AND group_id IS NULL THEN 'missing_group'
              WHEN target_type = 2 AND g_deleted = 1 THEN 'deleted_group'
              WHEN coalesce(list_contains(toks, ''), false) THEN 'empty_token'
              WHEN coalesce(list_contains(toks, master), false) THEN 'self_target' END AS reason
  FROM t) x
WHERE reason IS NOT NULL
