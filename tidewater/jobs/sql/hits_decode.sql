SELECT * EXCLUDE (data) FROM {{decoded_hits_payload}} d
