-- Home records without the user id; class label int, regression label double.
SELECT topic_partition, msg_offset, device_type, usage_hours_per_day, energy_consumption, user_preferences,
       CAST(malfunction_incidents AS DOUBLE) AS malfunction_incidents, device_age_months, smart_home_efficiency
FROM home_records
