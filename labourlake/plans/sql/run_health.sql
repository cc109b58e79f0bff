SELECT feed_id, count(*) OVER feed AS runs, count(*) FILTER (ok) OVER feed AS successful_runs,
       avg(ok::INT) OVER feed AS success_share, avg(ok::INT) OVER feed > 0.95 AS meets_goal,
       run_id AS last_run_id, started_at AS last_started_at, ok AS last_run_ok, restart_stage
FROM runs
WINDOW feed AS (PARTITION BY feed_id)
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY started_at DESC, run_id DESC) = 1
