SELECT year, quarter, region, sex, count(*) AS workers, sum(w)::DOUBLE AS population,
       sum(w * informal)::DOUBLE / nullif(population, 0) AS rate, max(loaded_at) AS last_loaded_at
FROM workers
GROUP BY year, quarter, region, sex
