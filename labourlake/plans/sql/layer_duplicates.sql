SELECT layer, year, quarter, total AS first_rows, total AS total_rows, total - different AS duplicate_rows,
       duplicate_rows / nullif(total, 0) AS duplicate_rate, duplicate_rows = 0 AS meets_goal,
       different - unlike AS lookalikes
FROM (
    SELECT 'bronze' AS layer, year, quarter, count(*) AS total, count(DISTINCT (feed_id, raw)) AS different,
           NULL AS unlike
    FROM bronze_lines GROUP BY year, quarter
    UNION ALL
    SELECT layer, year, quarter, count(record_id), count(record_id), count(DISTINCT traits)
    FROM (SELECT DISTINCT year, quarter, unnest(['silver', 'gold']) AS layer FROM bronze_lines)
    LEFT JOIN (SELECT year, quarter, record_id, unnest(['silver', if(informal IS NULL, NULL, 'gold')]) AS layer,
                      (feed_id, weight, age, household_size, weekly_hours, region, urban_rural, area_type, sex,
                       race, in_school, household_role, education, sector, occupation, firm_size, temporary_job,
                       tenure) AS traits
               FROM records) USING (year, quarter, layer)
    GROUP BY layer, year, quarter)
