WITH means AS (
  SELECT round(avg(dalys) FILTER (WHERE disease_group = 'communicable'), 6) AS c,
         round(avg(dalys) FILTER (WHERE disease_group = 'non-communicable'), 6) AS n
  FROM silver
),
countries AS (
  SELECT country, avg(income_per_capita) AS avg_income_per_capita, avg(care_access_pct) AS avg_care_access_pct,
         avg(dalys) FILTER (WHERE disease_group = 'communicable') AS communicable_dalys,
         avg(mortality_rate) FILTER (WHERE disease_group = 'communicable') AS communicable_mortality_rate,
         avg(dalys) FILTER (WHERE disease_group = 'non-communicable') AS non_communicable_dalys,
         avg(mortality_rate) FILTER (WHERE disease_group = 'non-communicable') AS non_communicable_mortality_rate
  FROM silver GROUP BY country
)
SELECT countries.*,
       CASE WHEN communicable_dalys IS NULL OR non_communicable_dalys IS NULL THEN NULL
            ELSE round(communicable_dalys, 6) > c AND round(non_communicable_dalys, 6) > n END AS double_burden
FROM countries, means
