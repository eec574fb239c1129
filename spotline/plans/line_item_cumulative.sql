WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
d AS (SELECT edi_order_number, date, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS daily
      FROM cur WHERE edi_order_number IS NOT NULL GROUP BY 1, 2)
SELECT edi_order_number, date, daily,
       CAST(sum(daily) OVER (PARTITION BY edi_order_number ORDER BY date) AS BIGINT) AS cumulative FROM d
