SELECT feed_id, year, quarter, count(*) AS silver_rows, count(informal) AS gold_rows,
       count(*) FILTER (informal = 1) AS informal_rows,
       coalesce(sum(weight) FILTER (informal IS NOT NULL), 0)::DOUBLE AS population
FROM records
GROUP BY feed_id, year, quarter
