-- Smart-home records with their batch of 1,000 within each partition, in offset order.
SELECT topic_partition, msg_offset, user_id, device_type, usage_hours_per_day, energy_consumption, user_preferences, malfunction_incidents, device_age_months, smart_home_efficiency,
       CAST(ceil(row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset) / 1000.0) AS INTEGER) AS batch_id
FROM home_records
