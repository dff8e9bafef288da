-- One row per traffic record column with its type and non-null count.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, CAST(non_null AS BIGINT) AS non_null,
       (SELECT count(*) FROM traffic_records) AS rows, 13 AS columns
FROM (
  SELECT 1 AS position, 'topic_partition' AS column_name, 'int' AS data_type, count(topic_partition) AS non_null FROM traffic_records
  UNION ALL
  SELECT 2 AS position, 'msg_offset' AS column_name, 'bigint' AS data_type, count(msg_offset) AS non_null FROM traffic_records
  UNION ALL
  SELECT 3 AS position, 'city' AS column_name, 'string' AS data_type, count(city) AS non_null FROM traffic_records
  UNION ALL
  SELECT 4 AS position, 'vehicle_type' AS column_name, 'string' AS data_type, count(vehicle_type) AS non_null FROM traffic_records
  UNION ALL
  SELECT 5 AS position, 'weather' AS column_name, 'string' AS data_type, count(weather) AS non_null FROM traffic_records
  UNION ALL
  SELECT 6 AS position, 'economic_condition' AS column_name, 'string' AS data_type, count(economic_condition) AS non_null FROM traffic_records
  UNION ALL
  SELECT 7 AS position, 'day_of_week' AS column_name, 'string' AS data_type, count(day_of_week) AS non_null FROM traffic_records
  UNION ALL
  SELECT 8 AS position, 'hour_of_day' AS column_name, 'int' AS data_type, count(hour_of_day) AS non_null FROM traffic_records
  UNION ALL
  SELECT 9 AS position, 'speed' AS column_name, 'double' AS data_type, count(speed) AS non_null FROM traffic_records
  UNION ALL
  SELECT 10 AS position, 'is_peak_hour' AS column_name, 'int' AS data_type, count(is_peak_hour) AS non_null FROM traffic_records
  UNION ALL
  SELECT 11 AS position, 'random_event_occurred' AS column_name, 'int' AS data_type, count(random_event_occurred) AS non_null FROM traffic_records
  UNION ALL
  SELECT 12 AS position, 'energy_consumption' AS column_name, 'double' AS data_type, count(energy_consumption) AS non_null FROM traffic_records
  UNION ALL
  SELECT 13 AS position, 'traffic_density' AS column_name, 'double' AS data_type, count(traffic_density) AS non_null FROM traffic_records
) s
