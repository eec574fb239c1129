WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
w AS (SELECT dma_code, CAST(isoyear(date) AS BIGINT) AS iso_year, CAST(weekofyear(date) AS BIGINT) AS iso_week,
             CAST(date_trunc('week', date) AS DATE) AS wk, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
      FROM cur WHERE edi_order_number IS NOT NULL AND dma_code IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT a.dma_code, a.iso_year, a.iso_week, a.impressions, b.impressions AS prev_impressions,
       a.impressions - b.impressions AS change
FROM w a LEFT JOIN w b ON a.dma_code = b.dma_code AND b.wk = a.wk - 7
