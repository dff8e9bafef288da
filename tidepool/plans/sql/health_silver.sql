-- Cleaned, typed, deduplicated health records with their disease group.
WITH m AS (
  SELECT value, regexp_replace(value, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS clean
  FROM health_feed
),
r AS (
  SELECT
         json_extract_string(clean, '$."country"') AS country,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."year"') AS DECIMAL(38,18))) AS INTEGER) AS year,
         json_extract_string(clean, '$."disease"') AS disease,
         json_extract_string(clean, '$."age_group"') AS age_group,
         json_extract_string(clean, '$."sex"') AS sex,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."population_affected"') AS DECIMAL(38,18))) AS BIGINT) AS population_affected,
         CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."mortality_rate"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."mortality_rate"') AS DOUBLE) END AS mortality_rate,
         CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."dalys"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."dalys"') AS DOUBLE) END AS dalys,
         CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."income_per_capita"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."income_per_capita"') AS DOUBLE) END AS income_per_capita,
         CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."education_index"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."education_index"') AS DOUBLE) END AS education_index,
         CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."doctors_per_1000"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."doctors_per_1000"') AS DOUBLE) END AS doctors_per_1000,
         CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."care_access_pct"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."care_access_pct"') AS DOUBLE) END AS care_access_pct
  FROM m WHERE value IS NOT NULL AND json_valid(clean) AND json_type(clean::JSON) = 'OBJECT'
),
n AS (
  SELECT lower(regexp_replace(regexp_replace(regexp_replace(nfc_normalize(country), '[\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]', '', 'g'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS country, year, lower(regexp_replace(regexp_replace(regexp_replace(nfc_normalize(disease), '[\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]', '', 'g'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS disease, age_group, sex, population_affected, mortality_rate, dalys, income_per_capita, education_index, doctors_per_1000, care_access_pct FROM r
),
g AS (
  SELECT lower(regexp_replace(regexp_replace(regexp_replace(nfc_normalize(disease), '[\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]', '', 'g'), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS disease, min(disease_group) AS disease_group FROM disease_groups GROUP BY 1
)
SELECT DISTINCT n.country, n.year, n.disease, g.disease_group, n.age_group, n.sex, n.population_affected, n.mortality_rate, n.dalys, n.income_per_capita, n.education_index, n.doctors_per_1000, n.care_access_pct
FROM n LEFT JOIN g ON n.disease = g.disease
WHERE n.country IS NOT NULL AND n.country <> '' AND n.disease IS NOT NULL AND n.disease <> '' AND n.year IS NOT NULL
