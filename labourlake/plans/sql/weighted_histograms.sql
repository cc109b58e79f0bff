SELECT variable, informal, (floor(value / width) * width)::BIGINT AS bin_start,
       count(*) AS workers, sum(w)::DOUBLE AS population,
       population / nullif(sum(sum(w)) OVER (PARTITION BY variable, informal), 0) AS share
FROM (SELECT *, if(variable = 'income_usual', 500, 5) AS width
      FROM workers UNPIVOT (value FOR variable IN (age, weekly_hours, income_usual)))
GROUP BY variable, informal, bin_start
