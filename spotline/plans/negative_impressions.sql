SELECT file_name, edi_order_number, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(impressions) AS BIGINT) AS impressions
FROM spot_impressions WHERE impressions < 0 GROUP BY 1, 2, 3
