SELECT variable AS dimension, code, label, count(*) AS workers, sum(w)::DOUBLE AS population,
       sum(w * informal)::DOUBLE / nullif(sum(w), 0)::DOUBLE AS rate
FROM feature_values LEFT JOIN codebook USING (variable, code)
WHERE variable IN ('sex', 'race', 'region', 'education', 'sector', 'occupation', 'firm_size', 'tenure',
                   'household_role')
GROUP BY ALL
UNION ALL
SELECT 'all', NULL, NULL, count(*), coalesce(sum(w), 0)::DOUBLE,
       sum(w * informal)::DOUBLE / nullif(sum(w), 0)::DOUBLE
FROM workers
