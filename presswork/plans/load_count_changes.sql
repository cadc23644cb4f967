-- load_count_changes: reference result for the query of the same name (DuckDB).
WITH r AS (
  SELECT id, finished_at, unnest(map_entries(row_counts)) AS e
  FROM load_runs WHERE status = 'success' AND row_counts IS NOT NULL
), p AS (
  SELECT id, finished_at, e.key AS table_name, e.value AS rows FROM r
), w AS (
  SELECT id, finished_at, table_name, rows,
         lag(rows) OVER (PARTITION BY table_name ORDER BY finished_at ASC NULLS LAST, id) AS previous_rows
  FROM p
)
SELECT id AS run_id, finished_at, table_name, rows, previous_rows,
       (previous_rows IS NULL OR rows <> previous_rows) AS passed
FROM w
