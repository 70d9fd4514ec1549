SELECT * FROM subscriptions WHERE deleted IS DISTINCT FROM 1
