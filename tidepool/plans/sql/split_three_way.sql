-- Part of every traffic record from the first 8 hex digits of md5('12345:<partition>-<offset>').
SELECT topic_partition, msg_offset,
       CAST(CASE WHEN u < 0.33 THEN 1 WHEN u < 0.66 THEN 2 ELSE 3 END AS INTEGER) AS part
FROM (SELECT topic_partition, msg_offset,
             CAST(('0x' || substr(md5('12345:' || topic_partition || '-' || msg_offset), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
      FROM traffic_records) h
