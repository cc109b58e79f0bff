SELECT variable, 'numeric' AS kind, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS maximum
FROM (SELECT * REPLACE (weight::DOUBLE AS weight) FROM workers)
UNPIVOT INCLUDE NULLS (value FOR variable IN (
    age, household_size, weekly_hours, income_usual, income_actual, weight))
GROUP BY variable
UNION ALL BY NAME
SELECT variable, 'categorical' AS kind, sum(found)::BIGINT AS n, count(code) AS distinct_codes,
       first(code ORDER BY found DESC, code) AS top_code, nullif(max(found), 0) AS top_count
FROM (SELECT variable, code, count(code) AS found FROM feature_values
      WHERE variable NOT IN ('age', 'household_size', 'weekly_hours') GROUP BY ALL
      UNION ALL
      SELECT 'informal', informal, count(*) FROM workers GROUP BY informal)
GROUP BY variable
