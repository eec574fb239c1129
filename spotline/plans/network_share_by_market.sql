WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
pairs AS (SELECT DISTINCT spectrum_name, objective_name FROM network_map),
k AS (SELECT * FROM cur WHERE edi_order_number IS NOT NULL AND dma_code IS NOT NULL),
total AS (SELECT dma_code, coalesce(sum(impressions), 0) AS t FROM k GROUP BY 1),
m AS (SELECT k.dma_code, coalesce(p.objective_name, 'Unknown') AS network, k.impressions
      FROM k LEFT JOIN pairs p ON k.network = p.spectrum_name),
s AS (SELECT dma_code, network, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions FROM m GROUP BY 1, 2)
SELECT s.dma_code, s.network, s.impressions, CASE WHEN t.t <> 0 THEN CAST(s.impressions AS DOUBLE) / t.t END AS share
FROM s JOIN total t USING (dma_code)
