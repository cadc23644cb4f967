-- compare_periods: reference result for the query of the same name (DuckDB).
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
k AS (SELECT year(created_at) AS yr, CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) AS fat, count(*) AS n, count(DISTINCT cliente) AS c
  FROM sales GROUP BY 1),
p AS (SELECT y AS yr FROM (VALUES (2022), (2023), (2024), (2025)) v(y)),
r AS (SELECT p.yr, coalesce(k.fat, 0) AS fat, coalesce(k.n, 0) AS n, coalesce(k.c, 0) AS c FROM p LEFT JOIN k USING (yr))
SELECT CAST(a.yr AS VARCHAR) AS periodo, a.fat AS faturamento, a.n AS pedidos, CASE WHEN a.n > 0 THEN CAST(CAST((2 * CAST(a.fat * 100 AS HUGEINT) + a.n) // (2 * a.n) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS ticket_medio, a.c AS clientes,
  CASE WHEN a.yr % 2 = 1 THEN CAST(a.fat - b.fat AS DECIMAL(38,2)) END AS delta,
  CASE WHEN a.yr % 2 = 1 AND b.fat <> 0 THEN CAST(a.fat - b.fat AS DOUBLE) / CAST(b.fat AS DOUBLE) * 100 END AS delta_pct
FROM r a LEFT JOIN r b ON b.yr = a.yr - 1
