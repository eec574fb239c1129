SELECT advertiser, dma, dma_code, hour, date, daypart, day_of_week, network, insertion_order, edi_order_number, impressions, file_name, insertion_datetime, CAST(count(*) AS BIGINT) AS copies
FROM spot_impressions GROUP BY ALL HAVING count(*) >= 2
