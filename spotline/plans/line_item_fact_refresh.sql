WITH lo AS (SELECT date, max(file_name) AS file_name FROM order_line_impressions WHERE date IS NOT NULL GROUP BY 1),
owned AS (SELECT l.* FROM order_line_impressions l JOIN lo ON l.date = lo.date AND l.file_name = lo.file_name
          UNION ALL SELECT * FROM order_line_impressions WHERE date IS NULL)
SELECT advertiser, date, insertion_order, edi_order_number, CAST(sum(impressions) AS BIGINT) AS impressions,
       TIMESTAMPTZ '2023-07-05 00:00:00+00' AS bq_insertion_time, 'impression_feed_daily' AS dag_id,
       'manual__2023-07-05T00:00:00+00:00' AS dag_run_id, file_name
FROM owned GROUP BY file_name, advertiser, date, insertion_order, edi_order_number
