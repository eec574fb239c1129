SELECT s.file_name, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM load_runs l WHERE l.file_name = s.file_name) AS BIGINT) AS attempts
FROM spot_impressions s
WHERE NOT EXISTS (SELECT 1 FROM load_runs l WHERE l.file_name = s.file_name AND l.state = 'success')
GROUP BY s.file_name
