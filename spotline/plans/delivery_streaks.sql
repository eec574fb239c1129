WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
d AS (SELECT edi_order_number, date, sum(impressions) AS s FROM cur WHERE edi_order_number IS NOT NULL
      GROUP BY 1, 2 HAVING coalesce(sum(impressions), 0) > 0),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY edi_order_number ORDER BY date) AS INTEGER) AS grp FROM d)
SELECT edi_order_number, min(date) AS streak_start, max(date) AS streak_end,
       CAST(max(date) - min(date) + 1 AS BIGINT) AS days, CAST(sum(s) AS BIGINT) AS impressions
FROM g GROUP BY edi_order_number, grp
