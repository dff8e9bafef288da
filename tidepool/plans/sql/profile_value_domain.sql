-- Value domains of the traffic record columns; null counts as a value; first seen in feed order.
WITH long AS (
  SELECT 'city' AS column_name, CAST(city AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num, true AS is_text, 'string' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'vehicle_type' AS column_name, CAST(vehicle_type AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num, true AS is_text, 'string' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'weather' AS column_name, CAST(weather AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num, true AS is_text, 'string' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'economic_condition' AS column_name, CAST(economic_condition AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num, true AS is_text, 'string' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'day_of_week' AS column_name, CAST(day_of_week AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num, true AS is_text, 'string' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'hour_of_day' AS column_name, CAST(hour_of_day AS VARCHAR) AS value, CAST(hour_of_day AS DOUBLE) AS num, false AS is_text, 'int' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'speed' AS column_name, CAST(speed AS VARCHAR) AS value, CAST(speed AS DOUBLE) AS num, false AS is_text, 'double' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'is_peak_hour' AS column_name, CAST(is_peak_hour AS VARCHAR) AS value, CAST(is_peak_hour AS DOUBLE) AS num, false AS is_text, 'int' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'random_event_occurred' AS column_name, CAST(random_event_occurred AS VARCHAR) AS value, CAST(random_event_occurred AS DOUBLE) AS num, false AS is_text, 'int' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'energy_consumption' AS column_name, CAST(energy_consumption AS VARCHAR) AS value, CAST(energy_consumption AS DOUBLE) AS num, false AS is_text, 'double' AS kind, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'traffic_density' AS column_name, CAST(traffic_density AS VARCHAR) AS value, CAST(traffic_density AS DOUBLE) AS num, false AS is_text, 'double' AS kind, topic_partition, msg_offset FROM traffic_records
),
d AS (
  SELECT column_name, value, min((topic_partition, msg_offset)) AS first_seen, max(num) AS num,
         bool_and(is_text) AS is_text, min(kind) AS kind
  FROM long GROUP BY column_name, value
),
s AS (
  SELECT column_name, count(*) AS distinct_values, min(num) AS mn, max(num) AS mx, bool_and(is_text) AS is_text,
         min(kind) AS kind, bool_and(is_text) OR count(*) <= 20 AS complete
  FROM d GROUP BY column_name
),
r AS (
  SELECT d.column_name, s.distinct_values, s.complete, d.value,
         row_number() OVER (PARTITION BY d.column_name ORDER BY d.first_seen) AS position,
         CASE WHEN s.complete THEN NULL WHEN s.kind = 'double' THEN CAST(s.mn AS VARCHAR) ELSE CAST(CAST(s.mn AS BIGINT) AS VARCHAR) END AS min_value,
         CASE WHEN s.complete THEN NULL WHEN s.kind = 'double' THEN CAST(s.mx AS VARCHAR) ELSE CAST(CAST(s.mx AS BIGINT) AS VARCHAR) END AS max_value
  FROM d JOIN s USING (column_name)
)
SELECT column_name, distinct_values, complete, CAST(position AS INTEGER) AS position, value, min_value, max_value
FROM r WHERE complete OR position <= 5
