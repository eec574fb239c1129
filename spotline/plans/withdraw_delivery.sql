WITH others AS (
  SELECT s.*, dense_rank() OVER (PARTITION BY date ORDER BY insertion_datetime DESC, file_name DESC) AS age
  FROM spot_impressions s
  WHERE file_name <> (SELECT file_name FROM spot_impressions ORDER BY insertion_datetime DESC, file_name DESC LIMIT 1))
SELECT * EXCLUDE (age) FROM others WHERE age = 1 OR date IS NULL
