SELECT nielsen_dmaid, list_sort(list(dma_name)) AS names, CAST(count(*) AS BIGINT) AS n
FROM market_codes GROUP BY 1 HAVING count(*) >= 2
