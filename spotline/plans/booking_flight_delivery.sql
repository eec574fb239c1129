WITH owners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name,
           row_number() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, insertion_datetime FROM spot_impressions WHERE date IS NOT NULL))
  WHERE rn = 1),
cur AS (SELECT s.* FROM spot_impressions s JOIN owners o ON s.date = o.date AND s.file_name = o.file_name),
f AS (SELECT DISTINCT line_item_id, CAST(line_item_start_date AS DATE) AS flight_start,
             CAST(line_item_end_date AS DATE) AS flight_end
      FROM placement_dim WHERE product_name = 'Spectrum MVPD'),
k AS (SELECT CAST(edi_order_number AS VARCHAR) AS id, date, impressions FROM cur WHERE edi_order_number IS NOT NULL)
SELECT f.line_item_id, f.flight_start, f.flight_end,
       CAST(coalesce(sum(k.impressions) FILTER (WHERE k.date BETWEEN f.flight_start AND f.flight_end), 0) AS BIGINT) AS in_flight,
       CAST(coalesce(sum(k.impressions) FILTER (WHERE NOT (k.date BETWEEN f.flight_start AND f.flight_end)), 0) AS BIGINT) AS out_of_flight
FROM f LEFT JOIN k ON k.id = f.line_item_id GROUP BY 1, 2, 3
