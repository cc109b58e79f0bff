WITH scoped AS (
    SELECT variable, unnest(['state', 'all']) AS scope, unnest([state, NULL]) AS state, value, w
    FROM workers
    UNPIVOT (value FOR variable IN (age, household_size, weekly_hours, income_usual, income_actual))
    WHERE w > 0
),
placed AS (
    SELECT *, sum(w) OVER (peers ORDER BY value) AS reached, sum(w) OVER peers AS total,
           sum(w::DOUBLE * value) OVER peers / sum(w::DOUBLE) OVER peers AS centre
    FROM scoped
    WINDOW peers AS (PARTITION BY variable, scope, state)
)
SELECT variable, scope, state, count(*) AS workers, sum(w)::DOUBLE AS population, max(centre) AS mean,
       sqrt(sum(w * (value - centre) ^ 2) / population) AS stddev,
       min(value) FILTER (4 * reached >= total) AS p25, min(value) FILTER (2 * reached >= total) AS p50,
       min(value) FILTER (4 * reached >= 3 * total) AS p75
FROM placed
GROUP BY variable, scope, state
