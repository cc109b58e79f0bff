SELECT DISTINCT feed_id, year, quarter, line_no, source_file, loaded_at, sha256(raw) AS raw_sha256
FROM bronze_lines
