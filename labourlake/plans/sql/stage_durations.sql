SELECT stage, date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS month,
       count(*) AS executions, count(duration) AS timed, avg(duration) AS mean_seconds,
       quantile_cont(duration, 0.5) AS p50_seconds, quantile_cont(duration, 0.95) AS p95_seconds,
       max(duration) AS max_seconds
FROM (SELECT DISTINCT *, CASE WHEN ended_at >= started_at
                              THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS duration
      FROM run_log)
GROUP BY ALL
