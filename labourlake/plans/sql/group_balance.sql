SELECT *, sample_share / nullif(weighted_share, 0) AS representation
FROM (SELECT variable AS dimension, code, count(*) AS workers, sum(w)::DOUBLE AS population,
             count(*) / (SELECT count(*) FROM workers) AS sample_share,
             population / (SELECT nullif(sum(w), 0)::DOUBLE FROM workers) AS weighted_share
      FROM feature_values
      WHERE variable IN ('sex', 'race', 'region')
      GROUP BY variable, code)
