WITH h AS (SELECT * FROM {{latest_hits}} l),
     orders AS (SELECT *, try_cast(order_price AS DECIMAL(20,2)) AS price,
                       coalesce(nullif(upper(trim(currency)), ''), 'UNKNOWN') AS cur FROM h
                WHERE regexp_full_match(order_price, '[0-9]+(\.[0-9]{1,2})?'))
SELECT o.watch_id, o.client_id, c.gclid, c.date_time AS click_time, o.date_time AS order_time, o.price, o.cur AS currency
FROM orders o JOIN h c ON c.client_id = o.client_id AND c.gclid IS NOT NULL
 AND c.date_time <= o.date_time AND c.date_time >= o.date_time - INTERVAL 720 HOUR
WHERE o.price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.watch_id, o.client_id ORDER BY c.date_time DESC, c.watch_id DESC) = 1
