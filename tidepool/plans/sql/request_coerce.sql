-- Prediction requests projected onto their model's typed input schema, with the first problem per request.
WITH checked AS (
  SELECT request_id, endpoint, clean,
         coalesce(CASE WHEN json_valid(clean) THEN json_type(clean::JSON) = 'OBJECT' AND json_array_length(json_keys(clean)) > 0 END, false) AS ok
  FROM (SELECT request_id, endpoint,
               regexp_replace(body, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS clean
        FROM score_requests) r
),
parsed AS (SELECT request_id, endpoint, ok, CASE WHEN ok THEN clean END AS clean FROM checked)
SELECT request_id, endpoint, error,
       CAST(CASE WHEN error IS NULL THEN city END AS VARCHAR) AS city, CAST(CASE WHEN error IS NULL THEN vehicle_type END AS VARCHAR) AS vehicle_type, CAST(CASE WHEN error IS NULL THEN weather END AS VARCHAR) AS weather, CAST(CASE WHEN error IS NULL THEN economic_condition END AS VARCHAR) AS economic_condition, CAST(CASE WHEN error IS NULL THEN day_of_week END AS VARCHAR) AS day_of_week, CAST(CASE WHEN error IS NULL THEN hour_of_day END AS INTEGER) AS hour_of_day, CAST(CASE WHEN error IS NULL THEN speed END AS DOUBLE) AS speed, CAST(CASE WHEN error IS NULL THEN is_peak_hour END AS INTEGER) AS is_peak_hour, CAST(CASE WHEN error IS NULL THEN random_event_occurred END AS INTEGER) AS random_event_occurred, CAST(CASE WHEN error IS NULL THEN energy_consumption END AS DOUBLE) AS energy_consumption, CAST(CASE WHEN error IS NULL THEN traffic_density END AS DOUBLE) AS traffic_density, CAST(NULL AS VARCHAR) AS device_type, CAST(NULL AS DOUBLE) AS usage_hours_per_day, CAST(NULL AS INTEGER) AS user_preferences, CAST(NULL AS INTEGER) AS malfunction_incidents, CAST(NULL AS INTEGER) AS device_age_months
FROM (SELECT request_id, endpoint, CASE WHEN NOT ok THEN 'empty_body' WHEN (json_extract(clean, '$."Hour Of Day"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."Hour Of Day"') AS DECIMAL(38,18)) IS NULL THEN 'bad_value:hour_of_day' WHEN (json_extract(clean, '$."Speed"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."Speed"') AS DOUBLE) IS NULL THEN 'bad_value:speed' WHEN (json_extract(clean, '$."Is Peak Hour"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."Is Peak Hour"') AS DECIMAL(38,18)) IS NULL THEN 'bad_value:is_peak_hour' WHEN (json_extract(clean, '$."Random Event Occurred"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."Random Event Occurred"') AS DECIMAL(38,18)) IS NULL THEN 'bad_value:random_event_occurred' WHEN (json_extract(clean, '$."Energy Consumption"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."Energy Consumption"') AS DOUBLE) IS NULL THEN 'bad_value:energy_consumption' WHEN (json_extract(clean, '$."Traffic Density"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."Traffic Density"') AS DOUBLE) IS NULL THEN 'bad_value:traffic_density' END AS error,
         json_extract_string(clean, '$."City"') AS city,
         json_extract_string(clean, '$."Vehicle Type"') AS vehicle_type,
         json_extract_string(clean, '$."Weather"') AS weather,
         json_extract_string(clean, '$."Economic Condition"') AS economic_condition,
         json_extract_string(clean, '$."Day Of Week"') AS day_of_week,
         CASE WHEN NOT (json_extract(clean, '$."Hour Of Day"') IS NOT NULL) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."Hour Of Day"') AS DECIMAL(38,18))) AS INTEGER) END AS hour_of_day,
         CASE WHEN NOT (json_extract(clean, '$."Speed"') IS NOT NULL) THEN 0.0 ELSE TRY_CAST(json_extract_string(clean, '$."Speed"') AS DOUBLE) END AS speed,
         CASE WHEN NOT (json_extract(clean, '$."Is Peak Hour"') IS NOT NULL) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."Is Peak Hour"') AS DECIMAL(38,18))) AS INTEGER) END AS is_peak_hour,
         CASE WHEN NOT (json_extract(clean, '$."Random Event Occurred"') IS NOT NULL) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."Random Event Occurred"') AS DECIMAL(38,18))) AS INTEGER) END AS random_event_occurred,
         CASE WHEN NOT (json_extract(clean, '$."Energy Consumption"') IS NOT NULL) THEN 0.0 ELSE TRY_CAST(json_extract_string(clean, '$."Energy Consumption"') AS DOUBLE) END AS energy_consumption,
         CASE WHEN NOT (json_extract(clean, '$."Traffic Density"') IS NOT NULL) THEN 0.0 ELSE TRY_CAST(json_extract_string(clean, '$."Traffic Density"') AS DOUBLE) END AS traffic_density
      FROM parsed WHERE endpoint IN ('traffic_density', 'peak_hour', 'energy_consumption')) t
UNION ALL
SELECT request_id, endpoint, error,
       CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS vehicle_type, CAST(NULL AS VARCHAR) AS weather, CAST(NULL AS VARCHAR) AS economic_condition, CAST(NULL AS VARCHAR) AS day_of_week, CAST(NULL AS INTEGER) AS hour_of_day, CAST(NULL AS DOUBLE) AS speed, CAST(NULL AS INTEGER) AS is_peak_hour, CAST(NULL AS INTEGER) AS random_event_occurred, CAST(CASE WHEN error IS NULL THEN energy_consumption END AS DOUBLE) AS energy_consumption, CAST(NULL AS DOUBLE) AS traffic_density, CAST(CASE WHEN error IS NULL THEN device_type END AS VARCHAR) AS device_type, CAST(CASE WHEN error IS NULL THEN usage_hours_per_day END AS DOUBLE) AS usage_hours_per_day, CAST(CASE WHEN error IS NULL THEN user_preferences END AS INTEGER) AS user_preferences, CAST(CASE WHEN error IS NULL THEN malfunction_incidents END AS INTEGER) AS malfunction_incidents, CAST(CASE WHEN error IS NULL THEN device_age_months END AS INTEGER) AS device_age_months
FROM (SELECT request_id, endpoint, CASE WHEN NOT ok THEN 'empty_body' WHEN (json_extract(clean, '$."UsageHoursPerDay"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."UsageHoursPerDay"') AS DOUBLE) IS NULL THEN 'bad_value:usage_hours_per_day' WHEN (json_extract(clean, '$."EnergyConsumption"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."EnergyConsumption"') AS DOUBLE) IS NULL THEN 'bad_value:energy_consumption' WHEN (json_extract(clean, '$."UserPreferences"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."UserPreferences"') AS DECIMAL(38,18)) IS NULL THEN 'bad_value:user_preferences' WHEN (json_extract(clean, '$."MalfunctionIncidents"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."MalfunctionIncidents"') AS DECIMAL(38,18)) IS NULL THEN 'bad_value:malfunction_incidents' WHEN (json_extract(clean, '$."DeviceAgeMonths"') IS NOT NULL) AND TRY_CAST(json_extract_string(clean, '$."DeviceAgeMonths"') AS DECIMAL(38,18)) IS NULL THEN 'bad_value:device_age_months' END AS error,
         json_extract_string(clean, '$."DeviceType"') AS device_type,
         CASE WHEN NOT (json_extract(clean, '$."UsageHoursPerDay"') IS NOT NULL) THEN 0.0 ELSE TRY_CAST(json_extract_string(clean, '$."UsageHoursPerDay"') AS DOUBLE) END AS usage_hours_per_day,
         CASE WHEN NOT (json_extract(clean, '$."EnergyConsumption"') IS NOT NULL) THEN 0.0 ELSE TRY_CAST(json_extract_string(clean, '$."EnergyConsumption"') AS DOUBLE) END AS energy_consumption,
         CASE WHEN NOT (json_extract(clean, '$."UserPreferences"') IS NOT NULL) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."UserPreferences"') AS DECIMAL(38,18))) AS INTEGER) END AS user_preferences,
         CASE WHEN NOT (json_extract(clean, '$."MalfunctionIncidents"') IS NOT NULL) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."MalfunctionIncidents"') AS DECIMAL(38,18))) AS INTEGER) END AS malfunction_incidents,
         CASE WHEN NOT (json_extract(clean, '$."DeviceAgeMonths"') IS NOT NULL) THEN 0 ELSE TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."DeviceAgeMonths"') AS DECIMAL(38,18))) AS INTEGER) END AS device_age_months
      FROM parsed WHERE endpoint IN ('efficiency', 'malfunction', 'segment')) h
