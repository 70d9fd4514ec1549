-- Every raw row with its payload fields as text and the first failing check.
SELECT data, meta_checkpoint, meta_timestamp, s_watch, s_client, s_counter, s_date, s_dt,
       s_title, s_url, s_gclid, s_artificial, s_charset, s_pv, s_link, s_download, s_not_bounce,
       s_http_error, s_goals, s_share_service, s_share_url, s_share_title, s_iframe, s_names, s_values,
       CASE WHEN j IS NULL THEN 'bad_json'
            WHEN s_watch IS NULL OR s_client IS NULL OR s_date IS NULL OR s_dt IS NULL THEN 'missing_key'
            WHEN NOT regexp_full_match(s_watch, '-?[0-9]{1,19}')
              OR NOT regexp_full_match(s_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR try_strptime(s_date, '%Y-%m-%d') IS NULL
              OR NOT regexp_full_match(s_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(s_dt, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_value'
       END AS reason
FROM (
  SELECT *,
         j->>'$."ym:pv:watchID"' AS s_watch, j->>'$."ym:pv:clientID"' AS s_client,
         j->>'$."ym:pv:counterID"' AS s_counter, j->>'$."ym:pv:date"' AS s_date,
         j->>'$."ym:pv:dateTime"' AS s_dt, j->>'$."ym:pv:title"' AS s_title,
         j->>'$."ym:pv:URL"' AS s_url, j->>'$."ym:pv:GCLID"' AS s_gclid,
         j->>'$."ym:pv:artificial"' AS s_artificial, j->>'$."ym:pv:pageCharset"' AS s_charset,
         j->>'$."ym:pv:isPageView"' AS s_pv, j->>'$."ym:pv:link"' AS s_link,
         j->>'$."ym:pv:download"' AS s_download, j->>'$."ym:pv:notBounce"' AS s_not_bounce,
         j->>'$."ym:pv:httpError"' AS s_http_error, j->>'$."ym:pv:goalsID"' AS s_goals,
         j->>'$."ym:pv:shareService"' AS s_share_service, j->>'$."ym:pv:shareURL"' AS s_share_url,
         j->>'$."ym:pv:shareTitle"' AS s_share_title, j->>'$."ym:pv:iFrame"' AS s_iframe,
         j->>'$."ym:pv:parsedParamsKey1"' AS s_names, j->>'$."ym:pv:parsedParamsKey2"' AS s_values
  FROM (SELECT *, CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data::JSON END AS j
        FROM raw_hits) r
) f
