SELECT year, quarter, sum(total)::BIGINT AS total_rows, sum(total - numbers)::BIGINT AS repeated_rows,
       sum(numbers - contents)::BIGINT AS duplicate_records,
       sum(total - contents) / sum(total) AS duplicate_rate,
       count(*) FILTER (total > contents) AS affected_files
FROM (SELECT feed_id, year, quarter, count(*) AS total, count(DISTINCT line_no) AS numbers,
             count(DISTINCT raw) AS contents
      FROM bronze_lines GROUP BY ALL)
GROUP BY year, quarter
