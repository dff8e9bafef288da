-- Traffic messages that cannot become records, with the reason.
WITH m AS (
  SELECT topic_partition, msg_offset, value,
         regexp_replace(value, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS clean
  FROM traffic_feed
)
SELECT topic_partition, msg_offset,
       CASE WHEN value IS NULL THEN 'null'
            WHEN NOT json_valid(clean) THEN 'not_json'
            ELSE 'not_object' END AS reason,
       value
FROM m
WHERE value IS NULL OR NOT json_valid(clean) OR json_type(clean::JSON) <> 'OBJECT'
