SELECT income, dimension, code,
       count(*) FILTER (informal = 0) AS formal_workers, count(*) FILTER (informal = 1) AS informal_workers,
       sum(w * value) FILTER (informal = 0) / sum(w) FILTER (informal = 0) AS formal_mean,
       sum(w * value) FILTER (informal = 1) / sum(w) FILTER (informal = 1) AS informal_mean,
       formal_mean - informal_mean AS gap, informal_mean / nullif(formal_mean, 0) AS ratio
FROM (SELECT income, value, w::DOUBLE AS w, informal,
             unnest(['all', 'sex', 'race', 'region']) AS dimension, unnest([NULL, sex, race, region]) AS code
      FROM workers UNPIVOT (value FOR income IN (income_usual, income_actual))
      WHERE weight > 0)
GROUP BY income, dimension, code
