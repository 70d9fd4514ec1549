-- The stream's final mart equals the mart loaded in one run from the same tables.
SELECT * FROM {{hits_mart_full_load}} m
