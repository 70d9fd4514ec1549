WITH c AS (SELECT date, client_id, count(*) AS n FROM {{latest_hits}} l GROUP BY date, client_id)
SELECT date, sum(n)::BIGINT AS hits, count(*) AS clients,
       arg_min(client_id, (-n, client_id)) AS top_client, max(n) AS top_hits,
       max(n) / sum(n) AS top_share
FROM c GROUP BY date
