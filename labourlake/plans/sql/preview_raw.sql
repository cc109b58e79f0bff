SELECT feed_id, line_no, (length(digits) // 2)::INT AS line_length,
       coalesce(array_to_string(
           [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(digits[:400], '..')], ''), '') AS preview,
       line_count AS manifest_lines
FROM lines LEFT JOIN notes USING (feed_id, year, quarter)
WHERE year = 2025 AND quarter = 4
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY line_no) <= 10
