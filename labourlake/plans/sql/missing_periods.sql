WITH requested AS (
    SELECT *, unnest([1, 2, 3, 4]) AS quarter
    FROM (SELECT feed_id, unnest([2023, 2024, 2025]) AS year
          FROM (SELECT feed_id FROM listing_pages
                UNION SELECT feed_id FROM release_archives
                UNION SELECT feed_id FROM bronze_lines))
),
linked AS (
    SELECT r.*, min(url || nullif(
        regexp_extract(html, 'href="(MICRO_0' || quarter || year || '(_[0-9]+)?\.zip)"', 1), '')) AS address
    FROM requested r LEFT JOIN listing_pages p ON p.feed_id = r.feed_id AND folder = year::VARCHAR
    GROUP BY ALL
)
SELECT * FROM (
    SELECT feed_id, year, quarter, address IS NOT NULL AS listed,
           EXISTS (FROM release_archives WHERE url = address AND content IS NOT NULL) AS downloaded,
           EXISTS (FROM bronze_lines b
                   WHERE b.feed_id = l.feed_id AND b.year = l.year AND b.quarter = l.quarter) AS loaded
    FROM linked l)
WHERE NOT (listed AND downloaded AND loaded)
