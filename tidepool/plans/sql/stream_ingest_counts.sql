-- Per traffic partition: messages, accepted, rejected and 100,000-record batches.
SELECT t.topic_partition, count(*) AS messages, count(r.msg_offset) AS saved, count(*) - count(r.msg_offset) AS rejected,
       CAST(ceil(count(r.msg_offset) / 100000.0) AS BIGINT) AS batches
FROM traffic_feed t LEFT JOIN traffic_records r USING (topic_partition, msg_offset)
GROUP BY t.topic_partition
