WITH pf AS (SELECT date, file_name, count(*) AS n, max(insertion_datetime) AS t
            FROM spot_impressions WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY t DESC, file_name DESC) AS rn FROM pf)
SELECT date, list_sort(list(file_name)) AS files, max(file_name) FILTER (WHERE rn = 1) AS current_file,
       CAST(max(n) FILTER (WHERE rn = 1) AS BIGINT) AS current_rows
FROM r GROUP BY date HAVING count(*) >= 2
