-- Yearly burden per disease group beside income and access to care.
SELECT disease_group, year, count(*) AS records, CAST(sum(population_affected) AS BIGINT) AS population_affected,
       avg(mortality_rate) AS avg_mortality_rate, avg(dalys) AS avg_dalys,
       avg(income_per_capita) AS avg_income_per_capita, avg(care_access_pct) AS avg_care_access_pct
FROM silver GROUP BY disease_group, year
