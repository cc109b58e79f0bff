SELECT * EXCLUDE (valid),
       max(recall) FILTER (valid) OVER peers - min(recall) FILTER (valid) OVER peers AS recall_gap,
       max(fpr) FILTER (valid) OVER peers - min(fpr) FILTER (valid) OVER peers AS fpr_gap
FROM group_errors
WINDOW peers AS (PARTITION BY model, attribute)
