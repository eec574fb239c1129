WITH ok AS (
  SELECT file_name, started_at, dag_id, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, attempt_id DESC) AS rn
    FROM load_runs WHERE state = 'success') WHERE rn = 1),
applied AS (SELECT s.*, ok.started_at, ok.dag_id, ok.run_id FROM spot_impressions s JOIN ok USING (file_name)),
aowners AS (
  SELECT date, file_name FROM (
    SELECT date, file_name, row_number() OVER (PARTITION BY date ORDER BY started_at DESC, file_name DESC) AS rn
    FROM (SELECT DISTINCT date, file_name, started_at FROM applied WHERE date IS NOT NULL))
  WHERE rn = 1),
afact AS (
  SELECT a.* FROM applied a JOIN aowners o ON a.date = o.date AND a.file_name = o.file_name
  UNION ALL SELECT * FROM applied WHERE date IS NULL),
per AS (SELECT file_name, count(*) AS rows, count(DISTINCT date) AS dates,
               count(*) FILTER (WHERE date IS NULL) AS ndr FROM afact GROUP BY 1)
SELECT ok.file_name, ok.run_id AS dag_run_id, CAST(coalesce(per.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(per.dates, 0) AS BIGINT) AS dates, CAST(coalesce(per.ndr, 0) AS BIGINT) AS null_date_rows
FROM ok LEFT JOIN per USING (file_name) WHERE ok.file_name IN (SELECT file_name FROM spot_impressions)
