-- Traffic category index: descending frequency, ties by value; n for null and unseen values.
WITH long AS (
  UNPIVOT (SELECT city, vehicle_type, weather, economic_condition, day_of_week FROM traffic_records)
  ON COLUMNS(*) INTO NAME column_name VALUE value
),
c AS (SELECT column_name, value, count(*) AS freq FROM long GROUP BY column_name, value)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value) - 1 AS INTEGER) AS index, freq
FROM c
UNION ALL
SELECT column_name, NULL, CAST(count(*) AS INTEGER), NULL FROM c GROUP BY column_name
