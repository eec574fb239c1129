WITH pf AS (SELECT date, file_name, max(insertion_datetime) AS t
            FROM spot_impressions WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY t, file_name) AS up,
             row_number() OVER (PARTITION BY date ORDER BY t DESC, file_name DESC) AS down,
             count(*) OVER (PARTITION BY date) AS nf FROM pf),
ends AS (SELECT date, max(file_name) FILTER (WHERE up = 1) AS first_file,
                max(file_name) FILTER (WHERE down = 1) AS current_file FROM r WHERE nf >= 2 GROUP BY 1),
sums AS (SELECT date, file_name, edi_order_number, coalesce(sum(impressions), 0) AS imps
         FROM spot_impressions WHERE date IS NOT NULL AND edi_order_number IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.date, s.edi_order_number,
       CAST(coalesce(sum(s.imps) FILTER (WHERE s.file_name = e.first_file), 0) AS BIGINT) AS first_imps,
       CAST(coalesce(sum(s.imps) FILTER (WHERE s.file_name = e.current_file), 0) AS BIGINT) AS current_imps,
       CAST(coalesce(sum(s.imps) FILTER (WHERE s.file_name = e.current_file), 0)
            - coalesce(sum(s.imps) FILTER (WHERE s.file_name = e.first_file), 0) AS BIGINT) AS delta
FROM sums s JOIN ends e ON s.date = e.date AND s.file_name IN (e.first_file, e.current_file)
GROUP BY 1, 2
