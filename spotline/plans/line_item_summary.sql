WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name)
SELECT edi_order_number, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS BIGINT) AS active_days, CAST(count(DISTINCT dma_code) AS BIGINT) AS markets,
       CAST(count(DISTINCT network) AS BIGINT) AS networks, CAST(sum(impressions) AS BIGINT) AS impressions
FROM cur WHERE edi_order_number IS NOT NULL GROUP BY 1
