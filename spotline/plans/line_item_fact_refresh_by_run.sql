WITH runs AS (
  SELECT * FROM line_feed_runs WHERE state = 'success'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, attempt_id DESC) = 1),
loaded AS (
  SELECT l.*, r.started_at, r.dag_id, r.run_id,
         dense_rank() OVER (PARTITION BY l.date ORDER BY r.started_at DESC, l.file_name DESC) AS age
  FROM order_line_impressions l JOIN runs r ON l.file_name = r.file_name)
SELECT advertiser, date, insertion_order, edi_order_number, CAST(sum(impressions) AS BIGINT) AS impressions,
       started_at AS bq_insertion_time, dag_id, run_id AS dag_run_id, file_name
FROM loaded WHERE age = 1 OR date IS NULL
GROUP BY advertiser, date, insertion_order, edi_order_number, started_at, dag_id, run_id, file_name
