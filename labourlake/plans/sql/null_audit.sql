SELECT year, quarter, variable, count(*) AS line_count, count(*) FILTER (field IS NULL) AS absent,
       count(*) FILTER (regexp_full_match(field, '(20)*')) AS blank,
       line_count - absent - blank - count(value) AS unreadable,
       count(*) FILTER (variable = 'race' AND value = 9) AS special, count(value) - special AS valid
FROM fields
WHERE variable NOT IN ('year', 'quarter')
GROUP BY year, quarter, variable
