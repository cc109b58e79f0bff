WITH series AS (
    SELECT state, year, quarter, count(*) AS workers, sum(w)::DOUBLE AS population,
           sum(w * informal)::DOUBLE / nullif(population, 0) AS rate
    FROM workers GROUP BY state, year, quarter
)
SELECT s.*, s.rate - q.rate AS quarter_change, s.rate - y.rate AS year_change
FROM series s
LEFT JOIN series q ON q.state IS NOT DISTINCT FROM s.state
    AND q.year * 4 + q.quarter = s.year * 4 + s.quarter - 1
LEFT JOIN series y ON y.state IS NOT DISTINCT FROM s.state AND y.year = s.year - 1 AND y.quarter = s.quarter
