SELECT 'rate' AS panel, 'all' AS item, sum(w * informal)::DOUBLE / nullif(sum(w), 0)::DOUBLE AS value
FROM workers
UNION ALL
SELECT 'rate', variable || '=' || code, sum(w * informal)::DOUBLE / nullif(sum(w), 0)::DOUBLE
FROM feature_values
WHERE variable IN ('sex', 'race', 'region', 'education', 'sector') AND code IS NOT NULL
GROUP BY variable, code
UNION ALL
SELECT 'factor', variable, avg(abs(phi)) FROM effects GROUP BY variable
UNION ALL
SELECT 'fairness', model || '/' || attribute || '/' || measure,
       max(rate) FILTER (valid) - min(rate) FILTER (valid)
FROM group_errors UNPIVOT INCLUDE NULLS (rate FOR measure IN (recall, fpr))
GROUP BY model, attribute, measure
UNION ALL
SELECT 'health', 'success_share', avg(ok::INT) FROM runs
UNION ALL
SELECT 'health', 'last_run_ok', first(ok::INT ORDER BY started_at DESC, run_id DESC, feed_id DESC) FROM runs
UNION ALL
SELECT 'coverage', 'first_period', min(10 * year + quarter) FROM workers
UNION ALL
SELECT 'coverage', 'last_period', max(10 * year + quarter) FROM workers
