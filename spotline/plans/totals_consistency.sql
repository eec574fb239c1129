WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name
        WHERE s.edi_order_number IS NOT NULL),
li AS (SELECT edi_order_number, date, coalesce(sum(impressions), 0) AS t FROM cur GROUP BY 1, 2),
mk AS (SELECT c.edi_order_number, c.date, coalesce(sum(c.impressions), 0) AS t
       FROM cur c LEFT JOIN market_codes m ON m.nielsen_dmaid = c.dma_code GROUP BY 1, 2),
pairs AS (SELECT DISTINCT spectrum_name, objective_name FROM network_map),
nw AS (SELECT c.edi_order_number, c.date, coalesce(sum(c.impressions), 0) AS t
       FROM cur c LEFT JOIN pairs p ON p.spectrum_name = c.network GROUP BY 1, 2)
SELECT li.edi_order_number, li.date, CAST(li.t AS BIGINT) AS line_item_imps, CAST(mk.t AS BIGINT) AS market_imps,
       CAST(nw.t AS BIGINT) AS network_imps, CAST(mk.t - li.t AS BIGINT) AS market_excess,
       CAST(nw.t - li.t AS BIGINT) AS network_excess
FROM li JOIN mk USING (edi_order_number, date) JOIN nw USING (edi_order_number, date)
WHERE mk.t <> li.t OR nw.t <> li.t
