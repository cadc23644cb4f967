-- customer_retention: reference result for the query of the same name (DuckDB).
WITH cust AS (SELECT DISTINCT id FROM shop_customers WHERE id IS NOT NULL AND id <> 0),
o AS (
  SELECT o.id, o.cliente, o.usuario, (CASE WHEN regexp_matches(lower(regexp_replace(CAST(o.origem AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(lower(regexp_replace(CAST(o.origem AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS DOUBLE)) AS INTEGER) END) AS origem, coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(o.total AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(o.total AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS total,
         coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(o.frete_valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(o.frete_valor AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS frete_valor, coalesce(greatest(TRY_CAST(replace(nullif(regexp_replace((CASE WHEN regexp_replace(CAST(o.desconto AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN ('', 'None', 'null') THEN NULL ELSE regexp_replace(CAST(o.desconto AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END), '[^0-9.,\-]', '', 'g'), ''), ',', '.') AS DECIMAL(18,2)), 0::DECIMAL(18,2)), 0::DECIMAL(18,2)) AS desconto,
         coalesce(lower(regexp_replace(CAST(o.devolucao_completa AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('1','true','t','yes','s','sim','2'), false) AS dev, (CASE WHEN regexp_matches(regexp_replace(CAST(o.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$') AND NOT starts_with(regexp_replace(CAST(o.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '0000-00-00') THEN TRY_CAST(replace(regexp_replace(regexp_replace(CAST(o.data AS VARCHAR), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS created_at
  FROM shop_orders o
  WHERE o.id IS NOT NULL AND o.id <> 0 AND o.cliente IN (SELECT id FROM cust)
),
orders AS (SELECT * FROM o WHERE created_at IS NOT NULL),
sales AS (SELECT * FROM orders WHERE NOT dev),
f AS (SELECT cliente, bool_or(created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00') AS a, bool_or(created_at >= TIMESTAMP '2025-01-01 00:00:00' AND created_at < TIMESTAMP '2026-01-01 00:00:00') AS b
  FROM sales GROUP BY cliente),
k AS (SELECT count(*) FILTER (WHERE a) AS ativos_a, count(*) FILTER (WHERE b) AS ativos_b, count(*) FILTER (WHERE a AND b) AS retornantes,
  count(*) FILTER (WHERE b AND NOT a) AS novos, count(*) FILTER (WHERE a AND NOT b) AS perdidos FROM f)
SELECT *, CASE WHEN ativos_a > 0 THEN retornantes / ativos_a * 100 END AS taxa_retencao,
  CASE WHEN ativos_b > 0 THEN retornantes / ativos_b * 100 END AS taxa_retorno FROM k
