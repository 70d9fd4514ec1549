-- Mart rows of both feeds.
SELECT 'main' AS feed, * FROM {{hits_mart_full_load}} m
UNION ALL SELECT 'shop', * FROM {{shop:hits_mart_full_load}} s
