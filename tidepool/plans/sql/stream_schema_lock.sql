-- Keys of the first accepted traffic message, in the order written.
WITH first AS (
  SELECT value FROM traffic_records r JOIN traffic_feed f USING (topic_partition, msg_offset)
  ORDER BY topic_partition, msg_offset LIMIT 1
)
SELECT CAST(generate_subscripts(k, 1) AS INTEGER) AS position, unnest(k) AS column_name
FROM (SELECT json_keys(regexp_replace(value, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g')) AS k FROM first) s
