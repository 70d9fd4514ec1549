SELECT date, goal_id, count(DISTINCT (watch_id, client_id)) AS hits, count(DISTINCT client_id) AS clients
FROM (SELECT date, watch_id, client_id, unnest(goals_id) AS goal_id FROM {{latest_hits}} l) g
WHERE goal_id IS NOT NULL GROUP BY ALL
