-- Slot and width of every traffic record's category one-hot blocks (width n+1; null and unseen in the last slot).
WITH idx AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY freq DESC, value) - 1 AS INTEGER) AS slot
  FROM (SELECT column_name, value, count(*) AS freq FROM (
          UNPIVOT (SELECT city, vehicle_type, weather, economic_condition, day_of_week FROM traffic_records)
          ON COLUMNS(*) INTO NAME column_name VALUE value) l GROUP BY column_name, value) c
),
n AS (SELECT column_name, CAST(count(*) AS INTEGER) AS n FROM idx GROUP BY column_name),
long AS (
  SELECT topic_partition, msg_offset, 'city' AS column_name, city AS value FROM traffic_records
  UNION ALL SELECT topic_partition, msg_offset, 'vehicle_type', vehicle_type FROM traffic_records
  UNION ALL SELECT topic_partition, msg_offset, 'weather', weather FROM traffic_records
  UNION ALL SELECT topic_partition, msg_offset, 'economic_condition', economic_condition FROM traffic_records
  UNION ALL SELECT topic_partition, msg_offset, 'day_of_week', day_of_week FROM traffic_records
)
SELECT l.topic_partition, l.msg_offset, l.column_name, coalesce(i.slot, n.n) AS slot, n.n + 1 AS width
FROM long l JOIN n USING (column_name) LEFT JOIN idx i ON i.column_name = l.column_name AND i.value = l.value
