WITH numbered AS (
    SELECT variable, code, (row_number() OVER (ORDER BY variable, code NULLS FIRST) - 1)::INT AS slot
    FROM (SELECT DISTINCT variable, code FROM feature_values
          WHERE year < 2022 AND variable NOT IN ('age', 'household_size', 'weekly_hours'))
),
taken AS (
    SELECT respondent_id, list(slot ORDER BY slot) AS slots
    FROM feature_values f JOIN numbered n ON n.variable = f.variable AND n.code IS NOT DISTINCT FROM f.code
    GROUP BY respondent_id
)
SELECT respondent_id, year < 2022 AS is_train, (SELECT count(*)::INT FROM numbered) AS slot_count,
       coalesce(slots, []) AS slots,
       coalesce(age, avg(age) FILTER (year < 2022) OVER (), 0) AS age,
       coalesce(household_size, avg(household_size) FILTER (year < 2022) OVER (), 0) AS household_size,
       coalesce(weekly_hours, avg(weekly_hours) FILTER (year < 2022) OVER (), 0) AS weekly_hours
FROM workers LEFT JOIN taken USING (respondent_id)
