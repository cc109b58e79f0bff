SELECT feed_id, year, quarter, line_count AS manifest_lines, coalesce(total, 0) AS bronze_rows,
       coalesce(total - different, 0) AS repeated_rows, coalesce(different - whole, 0) AS bad_length,
       coalesce(whole, 0) - coalesce(silver, 0) AS duplicate_records, coalesce(silver, 0) AS silver_rows,
       coalesce(silver - employed, 0) AS not_employed, coalesce(employed - gold, 0) AS bad_category,
       coalesce(gold, 0) AS gold_rows, line_count - coalesce(different, 0) AS unexplained
FROM (SELECT feed_id, year, quarter, count(*) AS total FROM bronze_lines GROUP BY ALL)
JOIN (SELECT feed_id, year, quarter, count(*) AS different, count(*) FILTER (excess = 0) AS whole
      FROM lines GROUP BY ALL) USING (feed_id, year, quarter)
LEFT JOIN (SELECT feed_id, year, quarter, count(*) AS silver,
                  count(*) FILTER (employment = 1) AS employed, count(informal) AS gold
           FROM records GROUP BY ALL) USING (feed_id, year, quarter)
FULL JOIN notes USING (feed_id, year, quarter)
