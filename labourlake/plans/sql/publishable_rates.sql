SELECT year, quarter, state, sex, race,
       CASE WHEN count(*) < 5 THEN 'suppressed' WHEN count(*) < 30 THEN 'unstable' ELSE 'ok' END AS flag,
       if(count(*) < 5, NULL, count(*)) AS workers, if(count(*) < 5, NULL, sum(w)::DOUBLE) AS population,
       sum(w * informal)::DOUBLE / nullif(population, 0) AS rate
FROM workers
GROUP BY year, quarter, state, sex, race
