WITH placed AS (
    SELECT *, sum(units) OVER (PARTITION BY year, quarter) AS total,
           sum(units) OVER (PARTITION BY year, quarter ORDER BY income_usual)
               - sum(units) OVER (PARTITION BY year, quarter, income_usual) AS below
    FROM (SELECT *, (w::DECIMAL(38, 8) * 100000000)::HUGEINT AS units FROM workers)
    WHERE income_usual IS NOT NULL AND w > 0
)
SELECT year, quarter, (1 + 10 * below // total)::INT AS decile,
       min(income_usual) AS min_income, max(income_usual) AS max_income,
       sum(w::DOUBLE * income_usual) / sum(w) AS mean_income, count(*) AS workers,
       sum(w)::DOUBLE AS population, sum(w * informal)::DOUBLE / population AS rate
FROM placed
GROUP BY year, quarter, decile
