SELECT sex, race, count(*) AS workers, sum(w)::DOUBLE AS population,
       sum(w * informal)::DOUBLE / population AS rate,
       sum(w * stratum_rate) / population AS expected_rate, rate - expected_rate AS excess
FROM (SELECT *, (sum(w * informal) OVER stratum)::DOUBLE / sum(w) OVER stratum AS stratum_rate
      FROM workers WHERE w > 0
      WINDOW stratum AS (PARTITION BY education, sector, region))
GROUP BY sex, race
