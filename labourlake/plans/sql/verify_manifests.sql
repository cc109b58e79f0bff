SELECT feed_id, year, quarter, line_count AS manifest_lines, notes.sha256 AS manifest_sha256, actual_lines,
       if(last_line != '' AND sha256(unhex(text[:-3])) = notes.sha256, notes.sha256, sha256(unhex(text)))
           AS actual_sha256,
       CASE WHEN actual_lines IS NULL THEN 'missing_file'
            WHEN parsed IS NULL THEN 'no_manifest'
            WHEN manifest_lines IS NULL OR manifest_sha256 IS NULL THEN 'bad_manifest'
            WHEN manifest_lines != actual_lines THEN 'count_differs'
            WHEN manifest_sha256 != actual_sha256 THEN 'checksum_differs'
            ELSE 'ok' END AS verdict
FROM notes
FULL JOIN (SELECT feed_id, year, quarter, count(*) AS actual_lines, arg_max(digits, line_no) AS last_line,
                  string_agg(digits || '0A', '' ORDER BY line_no) AS text
           FROM lines GROUP BY ALL) USING (feed_id, year, quarter)
