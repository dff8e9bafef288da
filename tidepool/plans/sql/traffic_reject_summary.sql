-- Per topic partition and reason: quarantined traffic messages and their offset range.
SELECT topic_partition, reason, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM rejects GROUP BY topic_partition, reason
