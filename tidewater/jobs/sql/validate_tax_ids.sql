SELECT taxpayer_id, raw_tin, tax_id, status FROM {{validated_tax_ids}} v
