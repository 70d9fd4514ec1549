SELECT date, count(*) FILTER (WHERE artificial = 0) AS natural,
       count(*) FILTER (WHERE artificial = 1) AS artificial,
       count(*) FILTER (WHERE artificial IS NULL) AS unknown
FROM {{latest_hits}} l WHERE is_page_view = 1 AND event_category IS NULL GROUP BY date
