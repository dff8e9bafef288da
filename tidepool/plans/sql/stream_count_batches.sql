-- Per partition and batch of 1,000 smart-home records: size and offset range.
SELECT topic_partition, batch_id, count(*) AS records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM (SELECT topic_partition, msg_offset,
             CAST(ceil(row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset) / 1000.0) AS INTEGER) AS batch_id
      FROM home_records) b
GROUP BY topic_partition, batch_id
