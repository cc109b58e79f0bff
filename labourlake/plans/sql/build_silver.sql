SELECT records.* EXCLUDE (informal),
       (SELECT label FROM codebook WHERE variable = 'sex' AND code = sex) AS sex_label,
       (SELECT label FROM codebook WHERE variable = 'race' AND code = race) AS race_label,
       (SELECT label FROM codebook WHERE variable = 'region' AND code = region) AS region_label,
       (SELECT label FROM codebook WHERE variable = 'education' AND code = education) AS education_label,
       (SELECT label FROM codebook WHERE variable = 'sector' AND code = sector) AS sector_label
FROM records
