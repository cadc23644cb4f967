-- effective_payments: reference result for the query of the same name (DuckDB).
WITH cust AS (SELECT DISTINCT id FROM shop_customers WHERE id IS NOT NULL AND id <> 0),
ord AS (SELECT DISTINCT id FROM shop_orders WHERE id IS NOT NULL AND id <> 0),
acc AS (SELECT * FROM order_payments p WHERE p.id IS NOT NULL AND p.id <> 0 AND p.cliente IN (SELECT id FROM cust)),
p AS (
  SELECT p.id, p.cliente, p.pedido, p.original,
    coalesce(regexp_replace(CAST(p.forma AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS forma,
    coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(p.valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(p.valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS valor,
    coalesce((CASE WHEN regexp_matches(lower(regexp_replace(CAST(p.status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(lower(regexp_replace(CAST(p.status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS DOUBLE)) AS INTEGER) END), 0) AS status,
    (CASE WHEN regexp_matches(regexp_replace(CAST(p.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(p.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(p.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS created_at
  FROM acc p)
SELECT substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('order_payments:' || CAST(p.id AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('order_payments:' || CAST(p.id AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('order_payments:' || CAST(p.id AS VARCHAR))),14,3) || '-' || substr('89ab', ((position(substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('order_payments:' || CAST(p.id AS VARCHAR))),17,1) IN '0123456789abcdef') - 1) % 4) + 1, 1) || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('order_payments:' || CAST(p.id AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('order_payments:' || CAST(p.id AS VARCHAR))),21,12) AS id,
  substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_customers:' || CAST(p.cliente AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_customers:' || CAST(p.cliente AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_customers:' || CAST(p.cliente AS VARCHAR))),14,3) || '-' || substr('89ab', ((position(substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_customers:' || CAST(p.cliente AS VARCHAR))),17,1) IN '0123456789abcdef') - 1) % 4) + 1, 1) || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_customers:' || CAST(p.cliente AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_customers:' || CAST(p.cliente AS VARCHAR))),21,12) AS cliente_id,
  CASE WHEN p.pedido IN (SELECT id FROM ord) THEN substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_orders:' || CAST(p.pedido AS VARCHAR))),1,8) || '-' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_orders:' || CAST(p.pedido AS VARCHAR))),9,4) || '-5' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_orders:' || CAST(p.pedido AS VARCHAR))),14,3) || '-' || substr('89ab', ((position(substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_orders:' || CAST(p.pedido AS VARCHAR))),17,1) IN '0123456789abcdef') - 1) % 4) + 1, 1) || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_orders:' || CAST(p.pedido AS VARCHAR))),18,3) || '-' || substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode('shop_orders:' || CAST(p.pedido AS VARCHAR))),21,12) END AS pedido_id,
  p.forma, p.valor, p.created_at
FROM p
WHERE p.status = 1 AND p.forma NOT IN ('Estorno', 'Desconto', 'SaldoConta', 'Retirada', 'Distribuido')
  AND NOT (p.original IS NOT NULL AND p.original IN (SELECT id FROM acc))
