-- The first ten traffic records in feed order.
SELECT topic_partition, msg_offset, city, speed, traffic_density
FROM traffic_records ORDER BY topic_partition, msg_offset LIMIT 10
