SELECT *, (SELECT last(year || 'Q' || quarter ORDER BY year, quarter) FROM load_log
           WHERE run_id = last_run_id AND status != 'error') AS last_run_period
FROM (SELECT feed_id, first(year || 'Q' || quarter ORDER BY year, quarter) AS first_period,
             last(year || 'Q' || quarter ORDER BY year, quarter) AS last_period,
             count(DISTINCT (year, quarter)) AS periods, max(loaded_at) AS last_loaded_at
      FROM bronze_lines GROUP BY feed_id)
LEFT JOIN (SELECT feed_id, last(run_id ORDER BY started_at, run_id) AS last_run_id
           FROM run_log WHERE stage = 'ingest' GROUP BY feed_id) USING (feed_id)
