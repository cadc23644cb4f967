-- snapshot_status: reference result for the query of the same name (DuckDB).
WITH s AS (SELECT * FROM load_runs WHERE status = 'success'
  ORDER BY finished_at IS NULL, finished_at DESC, id DESC LIMIT 1),
l AS (SELECT * FROM load_runs ORDER BY started_at DESC, id DESC LIMIT 1)
SELECT (SELECT id FROM s) AS snapshot_id, (SELECT finished_at FROM s) AS snapshot_finished_at,
  (SELECT row_counts FROM s) AS snapshot_row_counts, (SELECT id FROM l) AS last_run_id,
  (SELECT status FROM l) AS last_run_status, (SELECT started_at FROM l) AS last_run_started_at,
  (SELECT finished_at FROM l) AS last_run_finished_at, coalesce((SELECT status FROM l) = 'running', false) AS is_running
