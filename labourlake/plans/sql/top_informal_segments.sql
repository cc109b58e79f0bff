SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY part DESC, sector NULLS LAST,
                          occupation NULLS LAST, firm_size NULLS LAST)::INT AS rank,
       sector, occupation, firm_size, workers, part::DOUBLE AS informal_population,
       part::DOUBLE / total AS rate, part::DOUBLE / sum(part) OVER (PARTITION BY state) AS state_share
FROM (SELECT state, sector, occupation, firm_size, count(*) AS workers, sum(w) AS total,
             sum(w * informal) AS part
      FROM workers GROUP BY ALL)
WHERE part > 0
QUALIFY rank <= 5
