-- Count, distinct count, most frequent value (ties: smallest) and its count per traffic text column.
WITH long AS (
  UNPIVOT (SELECT city, vehicle_type, weather, economic_condition, day_of_week FROM traffic_records) ON COLUMNS(*) INTO NAME column_name VALUE value
),
vc AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value)
SELECT column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS unique,
       arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM vc GROUP BY column_name
