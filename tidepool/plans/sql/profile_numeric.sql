-- Count, mean, sample std, min, interpolated quartiles and max of each traffic measure.
WITH long AS (
  UNPIVOT (SELECT CAST(hour_of_day AS DOUBLE) AS hour_of_day, CAST(speed AS DOUBLE) AS speed, CAST(is_peak_hour AS DOUBLE) AS is_peak_hour, CAST(random_event_occurred AS DOUBLE) AS random_event_occurred, CAST(energy_consumption AS DOUBLE) AS energy_consumption, CAST(traffic_density AS DOUBLE) AS traffic_density FROM traffic_records) ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY column_name
