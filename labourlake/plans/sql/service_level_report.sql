SELECT * FROM (
    SELECT feed_id, 'duplicate_rate' AS indicator,
           1 - count(DISTINCT (year, quarter, raw)) / count(*) AS value, value = 0 AS met
    FROM bronze_lines GROUP BY feed_id
    UNION ALL
    SELECT feed_id, 'unexplained_lines', sum(abs(line_count - coalesce(found, 0))) AS value, value = 0
    FROM notes
    LEFT JOIN (SELECT feed_id, year, quarter, count(*) AS found FROM lines GROUP BY ALL)
        USING (feed_id, year, quarter)
    GROUP BY feed_id
    UNION ALL
    SELECT feed_id, 'success_share', avg(ok::INT) AS value, value > 0.95 FROM runs GROUP BY feed_id
    UNION ALL
    SELECT feed_id, 'quarter_run_seconds', max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS value,
           value < 900
    FROM runs
    WHERE ok AND run_id IN (SELECT run_id FROM load_log GROUP BY ALL HAVING count(DISTINCT (year, quarter)) = 1)
    GROUP BY feed_id)
WHERE value IS NOT NULL
