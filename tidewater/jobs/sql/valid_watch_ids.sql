SELECT DISTINCT watch_id FROM {{decoded_hits_payload}} d
