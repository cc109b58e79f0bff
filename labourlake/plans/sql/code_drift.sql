WITH shares AS (
    SELECT variable, code, year * 4 + quarter - 1 AS number,
           count(*) / sum(count(*)) OVER (PARTITION BY variable, year, quarter) AS share
    FROM published_codes GROUP BY variable, code, year, quarter
),
pairs AS (
    SELECT coalesce(a.variable, b.variable) AS variable, coalesce(a.code, b.code) AS code,
           coalesce(a.number, b.number + 1) AS number, a.share AS later, b.share AS earlier
    FROM shares a FULL JOIN shares b
        ON a.variable = b.variable AND a.code IS NOT DISTINCT FROM b.code AND a.number = b.number + 1
)
SELECT variable, number // 4 AS year, number % 4 + 1 AS quarter,
       sum(abs(coalesce(later, 0) - coalesce(earlier, 0))) / 2 AS distance,
       count(code) FILTER (earlier IS NULL) AS new_codes, count(code) FILTER (later IS NULL) AS lost_codes,
       coalesce(sum(later) FILTER (code IS NULL), 0) AS null_share
FROM pairs
GROUP BY variable, number
HAVING count(later) > 0 AND count(earlier) > 0
