WITH held AS (
  SELECT DISTINCT date, file_name, insertion_datetime,
         epoch_us(insertion_datetime) < epoch_us(CAST(date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 9 DAY AS TIMESTAMP)) AS in_time
  FROM spot_impressions WHERE date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS today,
         row_number() OVER (PARTITION BY date, in_time ORDER BY insertion_datetime DESC, file_name DESC) AS then
  FROM held),
rows AS (
  SELECT CAST(date_trunc('month', s.date) AS DATE) AS month, s.edi_order_number, s.impressions,
         r.today = 1 AS is_current, r.in_time AND r.then = 1 AS is_closed
  FROM spot_impressions s JOIN ranked r ON s.date = r.date AND s.file_name = r.file_name
  WHERE s.edi_order_number IS NOT NULL)
SELECT month, edi_order_number,
       CAST(coalesce(sum(impressions) FILTER (is_closed), 0) AS BIGINT) AS closed_imps,
       CAST(coalesce(sum(impressions) FILTER (is_current), 0) AS BIGINT) AS current_imps,
       CAST(coalesce(sum(impressions) FILTER (is_current), 0) - coalesce(sum(impressions) FILTER (is_closed), 0) AS BIGINT) AS adjustment
FROM rows WHERE is_closed OR is_current GROUP BY month, edi_order_number
