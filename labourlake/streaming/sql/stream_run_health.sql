SELECT make_timestamp(epoch_us(started_at))::DATE AS day, stage, count(*) AS executions,
       count(*) FILTER (succeeded) AS successes, count(*) FILTER (NOT succeeded) AS failures,
       count(*) FILTER (succeeded IS NULL) AS unfinished,
       successes / executions AS success_share, success_share <= 0.95 AS alert
FROM (SELECT DISTINCT * FROM run_log)
GROUP BY day, stage
