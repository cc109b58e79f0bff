SELECT sex, race, count(*) AS workers, coalesce(sum(weight), 0)::DOUBLE AS population,
       sum(weight * informal)::DOUBLE / nullif(population, 0) AS rate, avg(informal) AS unweighted_rate
FROM records
WHERE informal IS NOT NULL
GROUP BY sex, race
