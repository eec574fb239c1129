WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name)
SELECT date,
       CAST(count(*) FILTER (WHERE edi_order_number = 10477531) AS BIGINT) AS old_rows,
       CAST(count(*) FILTER (WHERE edi_order_number = 10542873) AS BIGINT) AS new_rows,
       CAST(sum(impressions) FILTER (WHERE edi_order_number = 10477531) AS BIGINT) AS old_imps,
       CAST(sum(impressions) FILTER (WHERE edi_order_number = 10542873) AS BIGINT) AS new_imps,
       count(*) FILTER (WHERE edi_order_number = 10477531) > 0 AND count(*) FILTER (WHERE edi_order_number = 10542873) > 0 AS collision
FROM cur WHERE edi_order_number IN (10477531, 10542873) GROUP BY date
