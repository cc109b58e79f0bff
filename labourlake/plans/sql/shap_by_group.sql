SELECT f.variable AS attribute, code, e.variable, count(*) AS workers,
       avg(phi) AS mean_phi, avg(abs(phi)) AS mean_abs_phi
FROM effects e JOIN feature_values f USING (respondent_id)
WHERE f.variable IN ('sex', 'race')
GROUP BY ALL
