WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
lo AS (SELECT date, max(file_name) AS file_name FROM order_line_impressions WHERE date IS NOT NULL GROUP BY 1),
lcur AS (SELECT l.* FROM order_line_impressions l JOIN lo ON l.date = lo.date AND l.file_name = lo.file_name),
a AS (SELECT edi_order_number, date, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS spot_imps FROM cur
      WHERE edi_order_number IS NOT NULL GROUP BY 1, 2),
b AS (SELECT edi_order_number, date, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS line_imps FROM lcur
      WHERE edi_order_number IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(a.edi_order_number, b.edi_order_number) AS edi_order_number, coalesce(a.date, b.date) AS date,
       a.spot_imps, b.line_imps, a.spot_imps - b.line_imps AS diff
FROM a FULL OUTER JOIN b ON a.edi_order_number = b.edi_order_number AND a.date = b.date
