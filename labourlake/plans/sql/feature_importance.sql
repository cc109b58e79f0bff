SELECT *, mean_abs_phi / nullif(sum(mean_abs_phi) OVER (), 0) AS share,
       row_number() OVER (ORDER BY mean_abs_phi DESC, variable)::INT AS rank
FROM (SELECT variable, avg(abs(phi)) AS mean_abs_phi FROM effects GROUP BY variable)
