WITH h AS (
  SELECT arg_max(date, (meta_timestamp, data)) AS date, count(*) AS versions,
         count(DISTINCT data) AS payloads, count(DISTINCT coalesce(title, '')) AS titles
  FROM {{decoded_hits_payload}} d GROUP BY watch_id, client_id)
SELECT date, count(*) AS hits, count(*) FILTER (WHERE titles > 1) AS edited_hits,
       sum(versions)::BIGINT AS versions, sum(versions - payloads)::BIGINT AS repeat_rows
FROM h GROUP BY date
