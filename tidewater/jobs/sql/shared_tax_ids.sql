SELECT tax_id, count(DISTINCT taxpayer_id) AS holders,
       list_sort(list_distinct(list(taxpayer_id))) AS taxpayer_ids,
       list_sort(list_distinct(list(source))) AS sources
FROM {{validated_tax_ids}} v WHERE tax_id IS NOT NULL
GROUP BY tax_id HAVING count(DISTINCT taxpayer_id) >= 2
