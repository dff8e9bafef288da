-- Missing cells per traffic record column, only where there are some.
SELECT column_name, missing FROM (
  SELECT 'city' AS column_name, count(*) - count(city) AS missing FROM traffic_records
  UNION ALL
  SELECT 'vehicle_type' AS column_name, count(*) - count(vehicle_type) AS missing FROM traffic_records
  UNION ALL
  SELECT 'weather' AS column_name, count(*) - count(weather) AS missing FROM traffic_records
  UNION ALL
  SELECT 'economic_condition' AS column_name, count(*) - count(economic_condition) AS missing FROM traffic_records
  UNION ALL
  SELECT 'day_of_week' AS column_name, count(*) - count(day_of_week) AS missing FROM traffic_records
  UNION ALL
  SELECT 'hour_of_day' AS column_name, count(*) - count(hour_of_day) AS missing FROM traffic_records
  UNION ALL
  SELECT 'speed' AS column_name, count(*) - count(speed) AS missing FROM traffic_records
  UNION ALL
  SELECT 'is_peak_hour' AS column_name, count(*) - count(is_peak_hour) AS missing FROM traffic_records
  UNION ALL
  SELECT 'random_event_occurred' AS column_name, count(*) - count(random_event_occurred) AS missing FROM traffic_records
  UNION ALL
  SELECT 'energy_consumption' AS column_name, count(*) - count(energy_consumption) AS missing FROM traffic_records
  UNION ALL
  SELECT 'traffic_density' AS column_name, count(*) - count(traffic_density) AS missing FROM traffic_records
) m WHERE missing > 0
