WITH p AS (SELECT 'main' AS feed, meta_checkpoint, data::JSON AS j FROM raw_hits WHERE json_valid(data) AND json_type(data) = 'OBJECT'
           UNION ALL
           SELECT 'shop', meta_checkpoint, data::JSON FROM shop_hits WHERE json_valid(data) AND json_type(data) = 'OBJECT'),
     days AS (SELECT feed, meta_checkpoint, count(*) AS payloads FROM p GROUP BY ALL),
     known_keys AS (SELECT 'ym:pv:' || unnest(['watchID', 'clientID', 'counterID', 'date', 'dateTime', 'title', 'URL', 'GCLID', 'artificial',
                    'pageCharset', 'isPageView', 'link', 'download', 'notBounce', 'httpError', 'goalsID', 'shareService', 'shareURL',
                    'shareTitle', 'iFrame', 'parsedParamsKey1', 'parsedParamsKey2']) AS key),
     entries AS (SELECT feed, meta_checkpoint, j, unnest(list_distinct(json_keys(j))) AS key FROM p),
     found AS (SELECT feed, meta_checkpoint, key, count(*) AS present,
                      count(*) FILTER (coalesce(j->>('$."' || key || '"'), '') <> '') AS filled FROM entries GROUP BY ALL),
     wanted AS (SELECT feed, meta_checkpoint, key FROM days, known_keys UNION SELECT feed, meta_checkpoint, key FROM found)
SELECT feed, meta_checkpoint, key, key IN (SELECT key FROM known_keys) AS known, payloads,
       coalesce(present, 0) AS present, coalesce(filled, 0) AS filled
FROM wanted JOIN days USING (feed, meta_checkpoint) LEFT JOIN found USING (feed, meta_checkpoint, key)
