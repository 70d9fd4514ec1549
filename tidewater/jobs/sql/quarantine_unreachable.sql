SELECT task_id, target, kept, CASE WHEN NOT kept THEN 'server unreachable' END AS error_text
FROM {{quarantine_rows}} q
