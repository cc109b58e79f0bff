SELECT run_id, count(*) AS periods, count(*) FILTER (status = 'new') AS new_periods,
       count(*) FILTER (status = 'replaced') AS replaced_periods,
       count(*) FILTER (status = 'unchanged') AS unchanged_periods,
       count(*) FILTER (status = 'error') AS error_periods,
       sum(line_count)::BIGINT AS total_lines, sum(seconds) AS total_seconds,
       coalesce(string_agg(year || 'Q' || quarter, ',' ORDER BY year, quarter) FILTER (status = 'error'), '')
           AS failed_periods,
       error_periods > 0 AS failed
FROM (SELECT DISTINCT * FROM load_log)
GROUP BY run_id
