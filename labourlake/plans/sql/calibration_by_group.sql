SELECT model, attribute, code, least(floor(10 * score), 9)::INT AS bin, count(*) AS workers,
       avg(score) AS mean_score, avg(informal) AS observed_rate, avg((score - informal) ^ 2) AS brier
FROM scored_groups
GROUP BY ALL
