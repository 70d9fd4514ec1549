WITH i AS (SELECT g.entity_id, i.field_type, lower(rtrim(i.field_name, ' ')) AS field, g.changed_at, i.item_id,
                  nullif(coalesce(new_value, new_description), '') AS value
           FROM change_items i JOIN change_groups g USING (change_id) WHERE g.changed_at < TIMESTAMP '2024-04-01 00:00:00'),
     starts AS (SELECT * FROM i
                WINDOW w AS (PARTITION BY entity_id, field_type, field ORDER BY changed_at, item_id, value NULLS FIRST)
                QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w),
     spells AS (SELECT *, lead(changed_at) OVER (PARTITION BY entity_id, field_type, field
                                                 ORDER BY changed_at, item_id, value NULLS FIRST) AS next_start FROM starts),
     lengths AS (SELECT *, date_diff('second', changed_at, coalesce(next_start, TIMESTAMP '2024-04-01 00:00:00')) AS s FROM spells)
SELECT field_type, field, value, count(*) AS spells, count(DISTINCT entity_id) AS entities,
       count(*) FILTER (next_start IS NULL) AS open_spells, sum(s)::BIGINT AS seconds, max(s) AS longest_seconds
FROM lengths GROUP BY ALL
