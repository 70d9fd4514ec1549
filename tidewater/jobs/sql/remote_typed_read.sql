SELECT p_name AS item_name, p_type AS alt_name, p_brand AS code,
       CAST(p_partkey AS VARCHAR) AS ext_id, CAST(p_size AS INTEGER) AS resource,
       CAST(p_retailprice AS DECIMAL(10, 2)) AS quantity
FROM part
