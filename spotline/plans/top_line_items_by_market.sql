WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
p AS (SELECT dma_code, edi_order_number, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
      FROM cur WHERE edi_order_number IS NOT NULL AND dma_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dma_code ORDER BY impressions DESC, edi_order_number) AS INTEGER) AS rank FROM p)
SELECT dma_code, rank, edi_order_number, impressions FROM r WHERE rank <= 5
