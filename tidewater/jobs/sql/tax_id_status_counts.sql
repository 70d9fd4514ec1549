SELECT source, status, count(*) AS taxpayers FROM {{validated_tax_ids}} v GROUP BY ALL
