SELECT year, quarter, stage, rule, variable, count(*) AS n
FROM (
    SELECT year, quarter, 'preprocess' AS stage, NULL AS variable,
           unnest(['rows_in', CASE WHEN copy > 1 THEN 'repeated_rows'
                                   WHEN excess IS DISTINCT FROM 0 THEN 'bad_length'
                                   WHEN record_id IS NULL THEN 'duplicate_records'
                                   ELSE 'rows_out' END]) AS rule
    FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, year, quarter, line_no) AS copy FROM bronze_lines)
    JOIN lines USING (feed_id, year, quarter, line_no)
    LEFT JOIN records USING (feed_id, year, quarter, line_no)
    UNION ALL
    SELECT year, quarter, 'transform', NULL,
           unnest(['rows_in', CASE WHEN employment IS NULL THEN 'null_employment'
                                   WHEN employment != 1 THEN 'not_employed'
                                   WHEN job_category IS NULL THEN 'null_category'
                                   WHEN informal IS NULL THEN 'bad_category'
                                   ELSE 'rows_out' END])
    FROM records
    UNION ALL
    SELECT year, quarter, 'preprocess', variable,
           CASE WHEN field IS NULL THEN 'absent'
                WHEN regexp_full_match(field, '(20)*') THEN 'blank'
                WHEN value IS NULL THEN 'unreadable'
                ELSE 'special' END
    FROM fields JOIN records USING (feed_id, year, quarter, line_no)
    WHERE variable NOT IN ('year', 'quarter') AND (value IS NULL OR (variable = 'race' AND value = 9)))
GROUP BY ALL
