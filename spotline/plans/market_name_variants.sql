SELECT dma_code, list_sort(list(DISTINCT dma)) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM spot_impressions WHERE dma_code IS NOT NULL AND dma IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT dma) >= 2
