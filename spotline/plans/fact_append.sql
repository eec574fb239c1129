SELECT advertiser, dma, dma_code, hour, date, daypart, day_of_week, network, insertion_order, edi_order_number, impressions, TIMESTAMPTZ '2023-07-05 00:00:00+00' AS bq_insertion_time, CAST(NULL AS VARCHAR) AS dag_id,
       CAST(NULL AS VARCHAR) AS dag_run_id, CAST(NULL AS VARCHAR) AS file_name
FROM spot_impressions
