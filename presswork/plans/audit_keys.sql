-- audit_keys: reference result for the query of the same name (DuckDB).
SELECT 'shop_customers' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM shop_customers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM shop_customers
UNION ALL
SELECT 'customer_addresses' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM customer_addresses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM customer_addresses
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM order_lines WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM order_lines
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM order_payments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM order_payments
UNION ALL
SELECT 'order_history' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM order_history WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM order_history
UNION ALL
SELECT 'ledger_entries' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM ledger_entries WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM ledger_entries
UNION ALL
SELECT 'shipment_events' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM shipment_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM shipment_events
UNION ALL
SELECT 'lookups' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM lookups WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM lookups
UNION ALL
SELECT 'product_categories' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM product_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM product_categories
UNION ALL
SELECT 'coupon_codes' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM coupon_codes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM coupon_codes
UNION ALL
SELECT 'load_runs' AS table_name, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
  count(id) - count(DISTINCT id) AS duplicates,
  (SELECT count(*) FROM (SELECT id FROM load_runs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE id IS NULL) = 0 AND count(id) - count(DISTINCT id) = 0 AS passed FROM load_runs
