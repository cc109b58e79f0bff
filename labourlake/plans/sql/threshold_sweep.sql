SELECT *, f1 IS NOT NULL
          AND row_number() OVER (PARTITION BY model ORDER BY f1 DESC NULLS LAST, threshold_pct) = 1 AS best
FROM (SELECT model, threshold_pct,
             count(*) FILTER (score > threshold_pct / 100 AND informal = 1) AS tp,
             count(*) FILTER (score > threshold_pct / 100 AND informal = 0) AS fp,
             count(*) FILTER (informal = 1) - tp AS fn, count(*) FILTER (informal = 0) - fp AS tn,
             tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
             fp / nullif(fp + tn, 0) AS fpr, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
      FROM (SELECT model, score, informal, unnest(range(101))::INT AS threshold_pct FROM scored)
      GROUP BY model, threshold_pct)
