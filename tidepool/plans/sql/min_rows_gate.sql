-- Row counts of the training sets against their minimums.
SELECT 'traffic' AS gate, count(*) AS rows, 100 AS min_rows, count(*) >= 100 AS ok FROM traffic_records
UNION ALL
SELECT 'home_set_' || batch_id, rows, 50, rows >= 50 FROM (
  SELECT batch_id, CAST(sum(n) OVER (ORDER BY batch_id) AS BIGINT) AS rows FROM (
    SELECT batch_id, count(*) AS n FROM (
      SELECT CAST(ceil(row_number() OVER (PARTITION BY topic_partition ORDER BY msg_offset) / 1000.0) AS INTEGER) AS batch_id
      FROM home_records) b GROUP BY batch_id) c) s
