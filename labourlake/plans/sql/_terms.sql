-- The terms that the statements in this folder and in streaming/sql share.
WITH people AS (
    SELECT *, greatest(coalesce(weight, 0), 0) AS w FROM respondents
),
workers AS (
    SELECT * REPLACE (nullif(race, 9) AS race), state // 10 AS region,
           (job_category IN (2, 4, 6, 10)
            OR (job_category IN (8, 9) AND registered IS DISTINCT FROM 1))::INT AS informal
    FROM people
    WHERE employment = 1 AND job_category BETWEEN 1 AND 10
),
-- One row per worker and feature.
feature_values AS (
    SELECT respondent_id, year, w, informal, variable, code
    FROM workers UNPIVOT INCLUDE NULLS (code FOR variable IN (
        age, household_size, weekly_hours, region, urban_rural, area_type, sex, race, in_school,
        household_role, education, sector, occupation, firm_size, temporary_job, tenure))
),
-- One row per respondent and coded variable.
published_codes AS (
    SELECT feed_id, year, quarter, w, variable, code
    FROM people UNPIVOT INCLUDE NULLS (code FOR variable IN (
        state, urban_rural, area_type, sex, race, in_school, firm_size, registered, temporary_job,
        tenure, household_role, education, employment, job_category, sector, occupation, contributes))
),
variables AS (
    SELECT unnest(['year', 'quarter']) AS variable, 'period' AS kind
    UNION ALL
    SELECT unnest(['weight', 'age', 'household_size', 'weekly_hours', 'income_usual', 'income_actual']),
           'measure'
    UNION ALL
    SELECT unnest(['state', 'urban_rural', 'area_type', 'sex', 'race', 'in_school', 'firm_size',
                   'registered', 'temporary_job', 'tenure', 'household_role', 'education',
                   'employment', 'job_category', 'sector', 'occupation', 'contributes']), 'coded'
),
-- Distinct Bronze lines. DuckDB slices text, so a line is handled as its hexadecimal digits.
lines AS (
    SELECT *, length(digits) // 2 - ends_with(digits, '0D')::INT - record_length AS excess
    FROM (SELECT DISTINCT *, hex(raw) AS digits FROM bronze_lines)
    LEFT JOIN (SELECT year, quarter, max(start_pos + width - 1) AS record_length
               FROM record_layouts GROUP BY ALL) USING (year, quarter)
),
-- One row per line and variable: its bytes, null if absent, and its value, null unless readable.
fields AS (
    SELECT *, CASE WHEN regexp_full_match(field, CASE variable
                       WHEN 'weight' THEN '(20)*(3[0-9])+(2E(3[0-9]){1,8})?(20)*'
                       ELSE '(20)*(3[0-9])+(20)*' END)
                   THEN CASE WHEN variable = 'weight'
                             THEN try_cast(decode(unhex(field)) AS DECIMAL(15, 8))
                             WHEN variable LIKE 'income%' THEN try_cast(decode(unhex(field)) AS BIGINT)
                             ELSE try_cast(decode(unhex(field)) AS INT) END END AS value
    FROM (
        SELECT feed_id, year, quarter, line_no, variable,
               CASE WHEN 2 * (start_pos + width - 1) <= strlen(digits)
                    THEN substr(digits, 2 * start_pos - 1, 2 * width) END AS field
        FROM (SELECT *, unnest((SELECT list(variable) FROM variables)) AS variable FROM lines)
        LEFT JOIN record_layouts USING (year, quarter, variable))
),
decoded AS (
    SELECT feed_id, year, quarter, line_no,
           v['year']::INT AS record_year, v['quarter']::INT AS record_quarter,
           v['state']::INT AS state, v['urban_rural']::INT AS urban_rural,
           v['area_type']::INT AS area_type, v['weight']::DECIMAL(15, 8) AS weight,
           v['sex']::INT AS sex, v['age']::INT AS age, v['race']::INT AS race,
           v['in_school']::INT AS in_school, v['firm_size']::INT AS firm_size,
           v['registered']::INT AS registered, v['temporary_job']::INT AS temporary_job,
           v['tenure']::INT AS tenure, v['household_role']::INT AS household_role,
           v['household_size']::INT AS household_size, v['education']::INT AS education,
           v['employment']::INT AS employment, v['job_category']::INT AS job_category,
           v['sector']::INT AS sector, v['occupation']::INT AS occupation,
           v['contributes']::INT AS contributes, v['income_usual']::BIGINT AS income_usual,
           v['income_actual']::BIGINT AS income_actual, v['weekly_hours']::INT AS weekly_hours
    FROM (SELECT feed_id, year, quarter, line_no, map_from_entries(list((variable, value))) AS v
          FROM fields GROUP BY ALL)
),
-- Each file's distinct lines of full length; `informal` is null for those who are no workers.
records AS (
    SELECT feed_id, year, quarter, sha256(raw) AS record_id, line_no, source_file,
           decoded.* EXCLUDE (feed_id, year, quarter, line_no, record_year, record_quarter)
                     REPLACE (nullif(race, 9) AS race),
           state // 10 AS region,
           CASE WHEN employment = 1 AND job_category BETWEEN 1 AND 10
                THEN (job_category IN (2, 4, 6, 10)
                      OR (job_category IN (8, 9) AND registered IS DISTINCT FROM 1))::INT END AS informal
    FROM lines JOIN decoded USING (feed_id, year, quarter, line_no)
    WHERE excess = 0
    QUALIFY row_number() OVER (PARTITION BY feed_id, year, quarter, raw ORDER BY line_no) = 1
),
notes AS (
    SELECT feed_id, year, quarter, note IS NOT NULL AS parsed,
           CASE json_type(note, 'source_url') WHEN 'VARCHAR' THEN note ->> 'source_url' END AS source_url,
           CASE json_type(note, 'source_file') WHEN 'VARCHAR' THEN note ->> 'source_file' END AS source_file,
           CASE WHEN json_type(note, 'linhas') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(note ->> 'linhas' AS BIGINT) END AS line_count,
           CASE json_type(note, 'sha256') WHEN 'VARCHAR' THEN note ->> 'sha256' END AS sha256,
           CASE WHEN regexp_matches(note ->> 'load_timestamp', ':.*(Z|[+-][0-9:]+)$')
                THEN try_cast(note ->> 'load_timestamp' AS TIMESTAMPTZ) END AS load_timestamp
    FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS note
          FROM manifests)
),
runs AS (
    SELECT feed_id, run_id, min(started_at) AS started_at, max(ended_at) AS ended_at,
           bool_and(succeeded IS TRUE) AS ok,
           first(stage ORDER BY started_at, stage) FILTER (succeeded IS NOT TRUE) AS restart_stage
    FROM run_log GROUP BY ALL
),
scored AS (
    SELECT *, (score > 0.5)::INT AS predicted
    FROM (SELECT DISTINCT * FROM model_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1)
    JOIN workers USING (respondent_id)
),
scored_groups AS (
    SELECT *, unnest(['all', 'sex', 'race']) AS attribute, unnest([NULL, sex, race]) AS code FROM scored
),
group_errors AS (
    SELECT *, code BETWEEN 1 AND if(attribute = 'sex', 2, 5) AS valid
    FROM (SELECT model, attribute, code,
                 count(*) FILTER (informal = 1) AS positives, count(*) FILTER (informal = 0) AS negatives,
                 avg(predicted) FILTER (informal = 1) AS recall, avg(predicted) FILTER (informal = 0) AS fpr
          FROM scored_groups WHERE attribute != 'all' GROUP BY ALL)
),
-- What each feature adds to a worker's margin under the stored logistic model.
effects AS (
    SELECT *, effect - avg(effect) OVER (PARTITION BY variable) AS phi
    FROM (SELECT respondent_id, f.variable,
                 coalesce(sum(coefficient * if(t.code IS NULL, f.code, (t.code = f.code)::INT)), 0) AS effect
          FROM feature_values f LEFT JOIN logistic_terms t ON t.variable = f.variable
          GROUP BY ALL)
)
