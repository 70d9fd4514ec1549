SELECT watch_id, client_id,
       ('0x' || left(sha256(length(watch_id::VARCHAR)::VARCHAR || ':' || watch_id::VARCHAR || '|'
                      || length(client_id)::VARCHAR || ':' || client_id), 15))::UBIGINT::BIGINT AS hit_id
FROM (SELECT DISTINCT watch_id, client_id FROM {{decoded_hits_payload}} d) k
