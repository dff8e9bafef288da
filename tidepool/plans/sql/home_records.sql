-- Typed smart-home records decoded from the home feed.
-- A message is accepted when its text, with bare NaN tokens read as null, is one JSON object.
WITH m AS (
  SELECT topic_partition, msg_offset, value,
         regexp_replace(value, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS clean
  FROM home_feed
)
SELECT topic_partition, msg_offset,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."UserID"') AS DECIMAL(38,18))) AS BIGINT) AS user_id,
       json_extract_string(clean, '$."DeviceType"') AS device_type,
       CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."UsageHoursPerDay"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."UsageHoursPerDay"') AS DOUBLE) END AS usage_hours_per_day,
       CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."EnergyConsumption"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."EnergyConsumption"') AS DOUBLE) END AS energy_consumption,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."UserPreferences"') AS DECIMAL(38,18))) AS INTEGER) AS user_preferences,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."MalfunctionIncidents"') AS DECIMAL(38,18))) AS INTEGER) AS malfunction_incidents,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."DeviceAgeMonths"') AS DECIMAL(38,18))) AS INTEGER) AS device_age_months,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."SmartHomeEfficiency"') AS DECIMAL(38,18))) AS INTEGER) AS smart_home_efficiency
FROM m
WHERE value IS NOT NULL AND json_valid(clean) AND json_type(clean::JSON) = 'OBJECT'
