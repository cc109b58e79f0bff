SELECT year, quarter, origin, count(*) AS workers, sum(w)::DOUBLE AS population,
       sum(w * informal)::DOUBLE / nullif(sum(w), 0)::DOUBLE AS rate,
       avg(age) AS mean_age, count(temporary_job) AS temporary_known
FROM (SELECT year, quarter, 'typed' AS origin, w, informal, age, temporary_job FROM workers
      UNION ALL
      SELECT year, quarter, 'raw', coalesce(weight, 0), informal, age, temporary_job
      FROM records WHERE informal IS NOT NULL)
GROUP BY ALL
