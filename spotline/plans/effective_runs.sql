WITH r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, attempt_id DESC) AS rn FROM load_runs),
s AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, attempt_id DESC) AS rn
      FROM load_runs WHERE state = 'success')
SELECT r.file_name, CAST((SELECT count(*) FROM load_runs x WHERE x.file_name = r.file_name) AS BIGINT) AS attempts,
       r.state AS final_state, s.run_id AS success_run_id, s.started_at AS success_at,
       (SELECT coalesce(bool_or(try_number > 1), false) FROM load_runs x WHERE x.file_name = r.file_name) AS retried
FROM r LEFT JOIN s ON s.file_name = r.file_name AND s.rn = 1 WHERE r.rn = 1
