SELECT model, year, quarter,
       count(*) FILTER (predicted = 1 AND informal = 1) AS tp,
       count(*) FILTER (predicted = 1 AND informal = 0) AS fp,
       count(*) FILTER (predicted = 0 AND informal = 1) AS fn,
       count(*) FILTER (predicted = 0 AND informal = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM scored
GROUP BY GROUPING SETS ((model, year, quarter), (model))
