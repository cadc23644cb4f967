-- enforce_constraints: reference result for the query of the same name (DuckDB).
WITH p AS (
  SELECT id, cliente, pedido, regexp_replace(CAST(status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS st FROM order_payments
), v AS (
  SELECT id,
   list_filter([
     CASE WHEN st IS NOT NULL AND st NOT IN ('0', '1', '2') THEN 'check_status' END,
     CASE WHEN cliente IS NOT NULL AND cliente <> 0 AND cliente NOT IN (SELECT id FROM shop_customers WHERE id IS NOT NULL) THEN 'fk_cliente' END,
     CASE WHEN pedido IS NOT NULL AND pedido <> 0 AND pedido NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL) THEN 'fk_pedido' END,
     CASE WHEN cliente IS NULL OR cliente = 0 THEN 'not_null_cliente' END], lambda x: x IS NOT NULL) AS violations
  FROM p)
SELECT id, len(violations) = 0 AS accepted, violations FROM v
