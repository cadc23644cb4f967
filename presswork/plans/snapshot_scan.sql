-- snapshot_scan: reference result for the query of the same name (DuckDB).
WITH d AS (SELECT coalesce(max(CAST(data AS DATE)) FILTER (WHERE CAST(data AS DATE) = DATE '2026-01-15'), max(CAST(data AS DATE))) AS d FROM order_history)
SELECT id, pedido, item, status, usuario, data FROM order_history WHERE CAST(data AS DATE) = (SELECT d FROM d)
