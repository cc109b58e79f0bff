SELECT feed_id, year, quarter, count(*) AS line_count, count(*) FILTER (digits = '') AS empty_lines,
       sum(length(digits) // 2)::BIGINT AS characters, max(length(digits) // 2)::INT AS longest_line,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(
           [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(digits, '(?:[0-7].)*(..)?', 1)
            IF byte >= '80'])))), ''), '') AS non_ascii
FROM lines
GROUP BY feed_id, year, quarter
