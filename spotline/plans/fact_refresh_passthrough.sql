WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
replayed AS (
  SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name
  UNION ALL
  SELECT * FROM spot_impressions WHERE date IS NULL)
SELECT advertiser, dma, dma_code, hour, date, daypart, day_of_week, network, insertion_order, edi_order_number, impressions, file_name, insertion_datetime FROM replayed
