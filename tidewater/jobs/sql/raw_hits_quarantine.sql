SELECT data, meta_checkpoint, meta_timestamp, reason FROM {{checked_hits}} c WHERE reason IS NOT NULL
