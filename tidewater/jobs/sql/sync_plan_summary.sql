SELECT target, action, count(*) AS tasks FROM {{sync_plan}} p GROUP BY ALL
