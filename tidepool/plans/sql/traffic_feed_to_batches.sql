-- Traffic records with their batch of 100,000 within each partition, in offset order.
SELECT topic_partition, msg_offset, city, vehicle_type, weather, economic_condition, day_of_week, hour_of_day, speed, is_peak_hour, random_event_occurred, energy_consumption, traffic_density,
       CAST(ceil(row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset) / 100000.0) AS INTEGER) AS batch_id
FROM traffic_records
