SELECT variable, code, count(*) AS people, count(DISTINCT feed_id) AS feeds,
       first(year || 'Q' || quarter ORDER BY year, quarter) AS first_period,
       last(year || 'Q' || quarter ORDER BY year, quarter) AS last_period
FROM published_codes ANTI JOIN codebook USING (variable, code)
WHERE code IS NOT NULL
GROUP BY variable, code
