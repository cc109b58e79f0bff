SELECT year, quarter, state, urban_rural, sex, nullif(race, 9) AS race, age,
       count(*) AS people, sum(w)::DOUBLE AS population
FROM people
GROUP BY ALL
HAVING count(*) < 5
