-- 80/20 split of home records from md5('100:<partition>-<offset>').
SELECT topic_partition, msg_offset, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS split
FROM (SELECT topic_partition, msg_offset,
             CAST(('0x' || substr(md5('100:' || topic_partition || '-' || msg_offset), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
      FROM home_records) h
