-- Cleaned taxpayer numbers with their first failing status.
SELECT taxpayer_id, raw_tin, source,
       CASE WHEN status IN ('valid', 'repaired') THEN v END AS tax_id, status
FROM (
  SELECT *, CASE WHEN raw_tin IS NULL THEN 'missing'
                 WHEN length(v) NOT IN (10, 12) THEN 'bad_length'
                 WHEN regexp_matches(v, '[^0-9]') THEN 'non_digit'
                 WHEN length(v) = 10 AND substr(v, 10, 1)::INT <> (
                        (2*substr(v,1,1)::INT + 4*substr(v,2,1)::INT + 10*substr(v,3,1)::INT + 3*substr(v,4,1)::INT
                         + 5*substr(v,5,1)::INT + 9*substr(v,6,1)::INT + 4*substr(v,7,1)::INT + 6*substr(v,8,1)::INT
                         + 8*substr(v,9,1)::INT) % 11) % 10 THEN 'bad_checksum'
                 WHEN length(v) = 12 AND (substr(v, 11, 1)::INT <> (
                        (7*substr(v,1,1)::INT + 2*substr(v,2,1)::INT + 4*substr(v,3,1)::INT + 10*substr(v,4,1)::INT
                         + 3*substr(v,5,1)::INT + 5*substr(v,6,1)::INT + 9*substr(v,7,1)::INT + 4*substr(v,8,1)::INT
                         + 6*substr(v,9,1)::INT + 8*substr(v,10,1)::INT) % 11) % 10
                      OR substr(v, 12, 1)::INT <> (
                        (3*substr(v,1,1)::INT + 7*substr(v,2,1)::INT + 2*substr(v,3,1)::INT + 4*substr(v,4,1)::INT
                         + 10*substr(v,5,1)::INT + 3*substr(v,6,1)::INT + 5*substr(v,7,1)::INT + 9*substr(v,8,1)::INT
                         + 4*substr(v,9,1)::INT + 6*substr(v,10,1)::INT + 8*substr(v,11,1)::INT) % 11) % 10) THEN 'bad_checksum'
                 WHEN padded THEN 'repaired' ELSE 'valid' END AS status
  FROM (SELECT *, length(rtrim(raw_tin, ' ')) IN (9, 11) AS padded,
               CASE WHEN length(rtrim(raw_tin, ' ')) IN (9, 11) THEN '0' || rtrim(raw_tin, ' ')
                    ELSE rtrim(raw_tin, ' ') END AS v
        FROM taxpayers) a
) b
