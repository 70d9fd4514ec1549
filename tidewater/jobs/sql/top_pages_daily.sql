SELECT date, url, pageviews, rnk::INTEGER AS rank FROM (
  SELECT date, url, pageviews, rank() OVER (PARTITION BY date ORDER BY pageviews DESC) AS rnk
  FROM (SELECT date, url, count(*) AS pageviews FROM {{latest_hits}} l
        WHERE hit_type = 'pageview' AND url IS NOT NULL GROUP BY ALL) c) r
WHERE rnk <= 10
