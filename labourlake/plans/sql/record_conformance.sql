WITH faults AS (
    SELECT feed_id, year, quarter, line_no,
           bool_or(value IS NULL AND NOT regexp_full_match(field, '(20)*')) AS unreadable,
           bool_or((variable = 'year' AND value IS DISTINCT FROM year)
                   OR (variable = 'quarter' AND value IS DISTINCT FROM quarter)) AS wrong_period
    FROM fields GROUP BY ALL
)
SELECT feed_id, year, quarter, count(*) AS line_count, record_length,
       sum((excess < 0)::INT)::BIGINT AS short_lines, sum((excess > 0)::INT)::BIGINT AS long_lines,
       sum((excess = 0)::INT * (unreadable IS TRUE)::INT)::BIGINT AS unreadable_lines,
       sum((excess = 0)::INT * wrong_period::INT)::BIGINT AS wrong_period_lines,
       (short_lines + long_lines + unreadable_lines + wrong_period_lines = 0) IS TRUE AS conforms
FROM lines JOIN faults USING (feed_id, year, quarter, line_no)
GROUP BY feed_id, year, quarter, record_length
