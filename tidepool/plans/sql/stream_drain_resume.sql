-- Every accepted traffic record lands in the first run.
SELECT topic_partition, msg_offset, 1 AS run FROM traffic_records
