SELECT date, cur AS currency,
       count(*) FILTER (WHERE ok) AS orders,
       sum(CASE WHEN ok THEN order_price::DECIMAL(20,2) END)::DECIMAL(20,2) AS revenue,
       count(*) FILTER (WHERE NOT ok) AS skipped
FROM (SELECT date, order_price, regexp_full_match(order_price, '[0-9]+(\.[0-9]{1,2})?') AND try_cast(order_price AS DECIMAL(20,2)) IS NOT NULL AS ok,
             CASE WHEN coalesce(upper(trim(currency)), '') = '' THEN 'UNKNOWN' ELSE upper(trim(currency)) END AS cur
      FROM {{latest_hits}} l WHERE order_price IS NOT NULL) p
GROUP BY ALL
