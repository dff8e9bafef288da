-- Typed traffic observations decoded from the traffic feed.
-- A message is accepted when its text, with bare NaN tokens read as null, is one JSON object.
WITH m AS (
  SELECT topic_partition, msg_offset, value,
         regexp_replace(value, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS clean
  FROM traffic_feed
)
SELECT topic_partition, msg_offset,
       json_extract_string(clean, '$."City"') AS city,
       json_extract_string(clean, '$."Vehicle Type"') AS vehicle_type,
       json_extract_string(clean, '$."Weather"') AS weather,
       json_extract_string(clean, '$."Economic Condition"') AS economic_condition,
       json_extract_string(clean, '$."Day Of Week"') AS day_of_week,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."Hour Of Day"') AS DECIMAL(38,18))) AS INTEGER) AS hour_of_day,
       CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."Speed"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."Speed"') AS DOUBLE) END AS speed,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."Is Peak Hour"') AS DECIMAL(38,18))) AS INTEGER) AS is_peak_hour,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(clean, '$."Random Event Occurred"') AS DECIMAL(38,18))) AS INTEGER) AS random_event_occurred,
       CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."Energy Consumption"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."Energy Consumption"') AS DOUBLE) END AS energy_consumption,
       CASE WHEN isnan(TRY_CAST(json_extract_string(clean, '$."Traffic Density"') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(clean, '$."Traffic Density"') AS DOUBLE) END AS traffic_density
FROM m
WHERE value IS NOT NULL AND json_valid(clean) AND json_type(clean::JSON) = 'OBJECT'
