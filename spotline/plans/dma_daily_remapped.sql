WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
replayed AS (
  SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name
  UNION ALL
  SELECT * FROM spot_impressions WHERE date IS NULL),
g AS (SELECT file_name, edi_order_number, dma, dma_code, date, sum(impressions) AS imps
      FROM replayed WHERE edi_order_number IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT 'Spectrum' AS partner, CASE WHEN g.edi_order_number = 10477531 THEN '10542873' ELSE CAST(g.edi_order_number AS VARCHAR) END AS line_item_id, CAST(NULL AS VARCHAR) AS ad_server_id,
       m.dma_name, g.dma_code AS nielsen_dmaid, CAST(year(g.date) AS BIGINT) AS week_year,
       CAST(weekofyear(g.date) AS BIGINT) AS week_no, g.date AS event_date, CAST(g.imps AS BIGINT) AS imps
FROM g LEFT JOIN market_codes m ON m.nielsen_dmaid = g.dma_code
