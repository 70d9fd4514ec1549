SELECT e.*, coalesce(s.ok, false) AS kept FROM {{expand_subscriptions}} e
LEFT JOIN (SELECT target, bool_or(ok) AS ok FROM server_status WHERE ok GROUP BY target) s USING (target)
