WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name)
SELECT insertion_order, CAST(count(DISTINCT edi_order_number) AS BIGINT) AS line_items,
       CAST(sum(impressions) AS BIGINT) AS impressions, min(date) AS first_date, max(date) AS last_date
FROM cur GROUP BY 1
