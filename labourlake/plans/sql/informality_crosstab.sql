SELECT grouping(household_role, sex, race)::INT AS level, household_role, sex, race, count(*) AS workers,
       sum(w)::DOUBLE AS population, sum(w * informal)::DOUBLE / nullif(population, 0) AS rate
FROM workers
GROUP BY CUBE (household_role, sex, race)
HAVING count(*) > 0
