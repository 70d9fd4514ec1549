SELECT * FROM raw_hits WHERE meta_timestamp = (SELECT min(meta_timestamp) FROM raw_hits)
