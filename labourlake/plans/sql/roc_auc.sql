SELECT model, attribute, code,
       count(*) FILTER (informal = 1) AS positives, count(*) FILTER (informal = 0) AS negatives,
       (sum(midrank * informal) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS midrank
      FROM scored_groups
      WINDOW ranking AS (PARTITION BY model, attribute, code ORDER BY score))
GROUP BY model, attribute, code
