-- payments_by_method: reference result for the query of the same name (DuckDB).
WITH p AS (
  SELECT coalesce(regexp_replace(CAST(forma AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS forma, coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS valor, coalesce((CASE WHEN regexp_matches(lower(regexp_replace(CAST(status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(lower(regexp_replace(CAST(status AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS DOUBLE)) AS INTEGER) END), 0) AS status
  FROM order_payments WHERE id IS NOT NULL AND id <> 0 AND cliente IN (SELECT id FROM shop_customers WHERE id IS NOT NULL AND id <> 0))
SELECT forma, count(*) AS pagamentos, CAST(sum(valor) AS DECIMAL(38,2)) AS total FROM p WHERE status = 1 AND forma <> 'Estorno' GROUP BY forma
