SELECT job_category, informal, CASE contributes WHEN 2 THEN 1 WHEN 1 THEN 0 END AS proxy,
       count(*) AS workers, sum(w)::DOUBLE AS population,
       population / (SELECT nullif(sum(w), 0)::DOUBLE FROM workers) AS share, proxy = informal AS agrees
FROM workers
GROUP BY job_category, informal, proxy
