WITH cells AS (
    SELECT variable, code, unnest([0, 1]) AS class,
           unnest([sum(w * (1 - informal)), sum(w * informal)])::DOUBLE / (SELECT sum(w) FROM workers) AS p
    FROM feature_values WHERE w > 0 GROUP BY variable, code
)
SELECT variable, count(*) FILTER (class = 1) AS levels,
       sum(CASE WHEN p > 0 THEN p * ln(p / e) END) AS mutual_information,
       sqrt(sum(CASE WHEN e > 0 THEN (p - e) ^ 2 / e END)) AS cramers_v
FROM (SELECT *, sum(p) OVER (PARTITION BY variable, code) * sum(p) OVER (PARTITION BY variable, class) AS e
      FROM cells)
GROUP BY variable
