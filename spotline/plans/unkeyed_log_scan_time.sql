SELECT DISTINCT insertion_order, date AS event_date, file_name, insertion_datetime AS log_time
FROM spot_impressions WHERE edi_order_number IS NULL
