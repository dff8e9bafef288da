-- Slot (null when all zeros) and width n of every smart-home record's device one-hot block.
WITH idx AS (
  SELECT device_type, CAST(row_number() OVER (ORDER BY freq DESC, device_type) - 1 AS INTEGER) AS slot
  FROM (SELECT device_type, count(*) AS freq FROM home_records WHERE device_type IS NOT NULL GROUP BY device_type) c
)
SELECT h.topic_partition, h.msg_offset, i.slot, (SELECT CAST(count(*) AS INTEGER) FROM idx) AS width
FROM home_records h LEFT JOIN idx i ON h.device_type = i.device_type
