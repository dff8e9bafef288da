-- Per traffic record column: type, rows, non-null, missing and distinct non-null values.
WITH long AS (
  SELECT 'city' AS column_name, 'string' AS data_type, city AS value FROM traffic_records
  UNION ALL SELECT 'vehicle_type', 'string', vehicle_type FROM traffic_records
  UNION ALL SELECT 'weather', 'string', weather FROM traffic_records
  UNION ALL SELECT 'economic_condition', 'string', economic_condition FROM traffic_records
  UNION ALL SELECT 'day_of_week', 'string', day_of_week FROM traffic_records
  UNION ALL SELECT 'hour_of_day', 'int', CAST(hour_of_day AS VARCHAR) FROM traffic_records
  UNION ALL SELECT 'speed', 'double', CAST(speed AS VARCHAR) FROM traffic_records
  UNION ALL SELECT 'is_peak_hour', 'int', CAST(is_peak_hour AS VARCHAR) FROM traffic_records
  UNION ALL SELECT 'random_event_occurred', 'int', CAST(random_event_occurred AS VARCHAR) FROM traffic_records
  UNION ALL SELECT 'energy_consumption', 'double', CAST(energy_consumption AS VARCHAR) FROM traffic_records
  UNION ALL SELECT 'traffic_density', 'double', CAST(traffic_density AS VARCHAR) FROM traffic_records
)
SELECT column_name, data_type, count(*) AS rows, count(value) AS non_null, count(*) - count(value) AS missing,
       count(DISTINCT value) AS distinct_values
FROM long GROUP BY column_name, data_type
