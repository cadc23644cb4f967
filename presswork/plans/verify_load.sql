-- verify_load: reference result for the query of the same name (DuckDB).
SELECT 'row_count' AS "check", 'shop_customers' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM shop_customers
UNION ALL
SELECT 'row_count' AS "check", 'customer_addresses' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM customer_addresses
UNION ALL
SELECT 'row_count' AS "check", 'shop_orders' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM shop_orders
UNION ALL
SELECT 'row_count' AS "check", 'order_lines' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM order_lines
UNION ALL
SELECT 'row_count' AS "check", 'order_payments' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM order_payments
UNION ALL
SELECT 'row_count' AS "check", 'order_history' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM order_history
UNION ALL
SELECT 'row_count' AS "check", 'ledger_entries' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM ledger_entries
UNION ALL
SELECT 'row_count' AS "check", 'shipment_events' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM shipment_events
UNION ALL
SELECT 'row_count' AS "check", 'coupon_codes' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM coupon_codes
UNION ALL
SELECT 'row_count' AS "check", 'product_categories' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM product_categories
UNION ALL
SELECT 'row_count' AS "check", 'lookups' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM lookups
UNION ALL
SELECT 'row_count' AS "check", 'load_runs' AS subject, CAST(count(*) AS DOUBLE) AS observed, 1.0 AS threshold, count(*) >= 1 AS passed FROM load_runs
UNION ALL
SELECT 'freshness', 'shop_orders', (epoch_us(TIMESTAMP '2026-04-06 00:00:00') - epoch_us(max((CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END)))) / 3.6e9, 72.0, coalesce((epoch_us(TIMESTAMP '2026-04-06 00:00:00') - epoch_us(max((CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END)))) / 3.6e9 <= 72, false) FROM shop_orders
UNION ALL
SELECT 'rows_after', 'shop_orders', CAST(count(*) FILTER (WHERE (CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END) > TIMESTAMP '2026-01-25 00:00:00') AS DOUBLE), 1.0, count(*) FILTER (WHERE (CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END) > TIMESTAMP '2026-01-25 00:00:00') >= 1 FROM shop_orders
UNION ALL
SELECT 'freshness', 'order_history', (epoch_us(TIMESTAMP '2026-04-06 00:00:00') - epoch_us(max(data))) / 3.6e9, 72.0, coalesce((epoch_us(TIMESTAMP '2026-04-06 00:00:00') - epoch_us(max(data))) / 3.6e9 <= 72, false) FROM order_history
UNION ALL
SELECT 'rows_after', 'order_history', CAST(count(*) FILTER (WHERE data > TIMESTAMP '2026-01-25 00:00:00') AS DOUBLE), 1.0, count(*) FILTER (WHERE data > TIMESTAMP '2026-01-25 00:00:00') >= 1 FROM order_history
UNION ALL
SELECT 'freshness', 'ledger_entries', (epoch_us(TIMESTAMP '2026-04-06 00:00:00') - epoch_us(max((CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END)))) / 3.6e9, 72.0, coalesce((epoch_us(TIMESTAMP '2026-04-06 00:00:00') - epoch_us(max((CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END)))) / 3.6e9 <= 72, false) FROM ledger_entries
UNION ALL
SELECT 'rows_after', 'ledger_entries', CAST(count(*) FILTER (WHERE (CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END) > TIMESTAMP '2026-01-25 00:00:00') AS DOUBLE), 1.0, count(*) FILTER (WHERE (CASE WHEN regexp_matches(CAST(data AS VARCHAR), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') AND NOT starts_with(CAST(data AS VARCHAR), '0000') THEN TRY_CAST(data AS TIMESTAMP) END) > TIMESTAMP '2026-01-25 00:00:00') >= 1 FROM ledger_entries
