SELECT model, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month, attribute, code,
       count(*) FILTER (predicted = 1 AND informal = 1) AS tp,
       count(*) FILTER (predicted = 1 AND informal = 0) AS fp,
       count(*) FILTER (predicted = 0 AND informal = 1) AS fn,
       count(*) FILTER (predicted = 0 AND informal = 0) AS tn,
       tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr
FROM scored_groups
WHERE attribute != 'all'
GROUP BY model, month, attribute, code
