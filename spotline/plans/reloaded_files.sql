WITH ok AS (SELECT file_name, count(*) AS sa, count(DISTINCT run_id) AS runs, min(started_at) AS f,
                   max(started_at) AS l FROM load_runs WHERE state = 'success' GROUP BY 1 HAVING count(*) >= 2),
st AS (SELECT file_name, count(*) AS n FROM spot_impressions GROUP BY 1)
SELECT ok.file_name, CAST(sa AS BIGINT) AS success_attempts, CAST(runs AS BIGINT) AS runs, f AS first_success,
       l AS last_success, CAST(coalesce(n, 0) AS BIGINT) AS staged_rows, CAST(coalesce(n, 0) * (sa - 1) AS BIGINT) AS extra_rows
FROM ok LEFT JOIN st USING (file_name)
