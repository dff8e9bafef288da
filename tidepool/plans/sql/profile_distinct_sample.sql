-- First ten distinct values of city and weather in feed order; icon is absent.
WITH long AS (
  SELECT 'city' AS column_name, city AS value, topic_partition, msg_offset FROM traffic_records
  UNION ALL
  SELECT 'weather' AS column_name, weather AS value, topic_partition, msg_offset FROM traffic_records
),
d AS (SELECT column_name, value, min((topic_partition, msg_offset)) AS first_seen FROM long GROUP BY column_name, value),
c AS (SELECT column_name, count(value) AS distinct_count FROM d GROUP BY column_name),
r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY first_seen) AS position FROM d)
SELECT r.column_name, true AS found, CAST(r.position AS INTEGER) AS position, r.value, c.distinct_count
FROM r JOIN c USING (column_name) WHERE r.position <= 10
UNION ALL
SELECT 'icon', false, NULL, NULL, NULL
