-- Burden per country and disease over the silver records.
SELECT country, disease, max(disease_group) AS disease_group, count(*) AS records,
       CAST(sum(population_affected) AS BIGINT) AS population_affected,
       avg(mortality_rate) AS avg_mortality_rate, avg(dalys) AS avg_dalys,
       avg(income_per_capita) AS avg_income_per_capita, avg(education_index) AS avg_education_index,
       avg(doctors_per_1000) AS avg_doctors_per_1000, avg(care_access_pct) AS avg_care_access_pct
FROM silver GROUP BY country, disease
