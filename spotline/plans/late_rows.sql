SELECT file_name, date, CAST(count(*) AS BIGINT) AS rows, CAST(sum(impressions) AS BIGINT) AS impressions
FROM spot_impressions
WHERE date < CAST(timezone('UTC', insertion_datetime) AS DATE) - 14
GROUP BY 1, 2
