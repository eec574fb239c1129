SELECT dma_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(edi_order_number) AS BIGINT) AS keyed_rows,
       CAST(sum(impressions) AS BIGINT) AS impressions
FROM spot_impressions s
WHERE NOT EXISTS (SELECT 1 FROM market_codes m WHERE m.nielsen_dmaid = s.dma_code)
GROUP BY 1
