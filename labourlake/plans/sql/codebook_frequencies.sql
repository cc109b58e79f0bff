SELECT variable, code, label, coalesce(found, 0) AS people, coalesce(total, 0)::DOUBLE AS population,
       population / (SELECT nullif(sum(w), 0)::DOUBLE FROM people) AS share
FROM (SELECT variable, code, count(*) AS found, sum(w) AS total FROM published_codes GROUP BY ALL)
FULL JOIN (SELECT * FROM codebook JOIN variables USING (variable) WHERE kind = 'coded') USING (variable, code)
