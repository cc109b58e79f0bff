SELECT respondent_id, feed_id, year, quarter, source_file, state, age, household_size, weekly_hours,
       region, urban_rural, area_type, sex, race, in_school, household_role, education, sector,
       occupation, firm_size, temporary_job, tenure, weight, income_usual, income_actual,
       job_category, informal
FROM workers
