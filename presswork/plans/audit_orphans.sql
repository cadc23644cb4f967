-- audit_orphans: reference result for the query of the same name (DuckDB).
SELECT 'shop_orders' AS child, 'cliente' AS fk, 'shop_customers' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE cliente NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)) AS orphans
FROM shop_orders WHERE cliente IS NOT NULL AND cliente <> 0
UNION ALL
SELECT 'customer_addresses' AS child, 'cliente' AS fk, 'shop_customers' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE cliente NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)) AS orphans
FROM customer_addresses WHERE cliente IS NOT NULL AND cliente <> 0
UNION ALL
SELECT 'order_lines' AS child, 'pedido' AS fk, 'shop_orders' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE pedido NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) AS orphans
FROM order_lines WHERE pedido IS NOT NULL AND pedido <> 0
UNION ALL
SELECT 'order_payments' AS child, 'pedido' AS fk, 'shop_orders' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE pedido NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) AS orphans
FROM order_payments WHERE pedido IS NOT NULL AND pedido <> 0
UNION ALL
SELECT 'order_payments' AS child, 'cliente' AS fk, 'shop_customers' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE cliente NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL)) AS orphans
FROM order_payments WHERE cliente IS NOT NULL AND cliente <> 0
UNION ALL
SELECT 'order_payments' AS child, 'original' AS fk, 'order_payments' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE original NOT IN (SELECT id FROM order_payments WHERE id IS NOT NULL)) AS orphans
FROM order_payments WHERE original IS NOT NULL AND original <> 0
UNION ALL
SELECT 'order_history' AS child, 'pedido' AS fk, 'shop_orders' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE pedido NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) AS orphans
FROM order_history WHERE pedido IS NOT NULL AND pedido <> 0
UNION ALL
SELECT 'shipment_events' AS child, 'pedido' AS fk, 'shop_orders' AS parent, count(*) AS checked,
  count(*) FILTER (WHERE pedido NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) AS orphans
FROM shipment_events WHERE pedido IS NOT NULL AND pedido <> 0
