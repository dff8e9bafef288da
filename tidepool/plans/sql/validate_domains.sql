-- Per traffic record, the columns whose non-null value breaks its rule, in column order.
SELECT topic_partition, msg_offset,
       list_filter([
         CASE WHEN city IS NOT NULL AND (city NOT IN ('SolarisVille', 'AquaCity', 'Neuroburg', 'Ecoopolis', 'TechHaven', 'MetropolisX')) THEN 'city' END,
         CASE WHEN vehicle_type IS NOT NULL AND (vehicle_type NOT IN ('Drone', 'Flying Car', 'Autonomous Vehicle', 'Car')) THEN 'vehicle_type' END,
         CASE WHEN weather IS NOT NULL AND (weather NOT IN ('Snowy', 'Solar Flare', 'Clear', 'Rainy', 'Electromagnetic Storm')) THEN 'weather' END,
         CASE WHEN economic_condition IS NOT NULL AND (economic_condition NOT IN ('Stable', 'Recession', 'Booming')) THEN 'economic_condition' END,
         CASE WHEN day_of_week IS NOT NULL AND (day_of_week NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')) THEN 'day_of_week' END,
         CASE WHEN hour_of_day IS NOT NULL AND (hour_of_day < 0 OR hour_of_day > 23) THEN 'hour_of_day' END,
         CASE WHEN speed IS NOT NULL AND (speed < 0) THEN 'speed' END,
         CASE WHEN is_peak_hour IS NOT NULL AND (is_peak_hour NOT IN (0, 1)) THEN 'is_peak_hour' END,
         CASE WHEN random_event_occurred IS NOT NULL AND (random_event_occurred NOT IN (0, 1)) THEN 'random_event_occurred' END,
         CASE WHEN energy_consumption IS NOT NULL AND (energy_consumption < 0) THEN 'energy_consumption' END,
         CASE WHEN traffic_density IS NOT NULL AND (traffic_density < 0) THEN 'traffic_density' END
       ], lambda x: x IS NOT NULL) AS violations
FROM traffic_records
